"""Tests for epidemic jobs on synthetic countries with known deltas, coverage and waves."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import combinations, groupby, pairwise

import pytest

from tallyworks.epidemic import coverage, deltas, queries
from tallyworks.epidemic.lags import case_death_lag
from tallyworks.epidemic.repair import repaired_series
from tallyworks.epidemic.revisions import revision_impact
from tallyworks.epidemic.waves import epidemic_waves
from tests.support import (
    assert_same_rows,
    make_input_df,
    rows_of,
    run_sql,
    write_inputs,
)

START = datetime(2020, 1, 1)


def make_daily_series(location, column, values, **constant_columns):
    base_row = {"continent": "East", "location": location, **constant_columns}
    return [
        base_row | {"date": START + timedelta(day), column: value}
        for day, value in enumerate(values)
    ]


def test_deltas_skip_missing_readings_and_coverage_compares_numerically(spark):
    readings = make_daily_series(
        "Vexland", "people_vaccinated", [None, "9", "n/a", "100", "95", "95"]
    )
    vaccinations_df = make_input_df(spark, "daily_vaccinations", readings)
    delta_dfs = {
        name: deltas.counter_deltas(vaccinations_df, name)
        for name in deltas.DELTA_COLUMNS
    }
    dynamics_df = deltas.vaccination_dynamics(vaccinations_df, delta_dfs).orderBy(
        "date"
    )
    assert [row.new_vacc for row in dynamics_df.collect()] == [None, 9, None, 91, -5, 0]

    cases_df = make_input_df(
        spark, "daily_cases", make_daily_series("Vexland", "population", [80.9] * 6)
    )
    coverage_df = coverage.vaccination_coverage(vaccinations_df, cases_df)
    assert rows_of(coverage_df) == [("East", "Vexland", 80, 125.0, 0.0, 0.0)]


def test_detects_waves_despite_noise_and_weekly_seasonality(spark):
    rng = random.Random(5)

    def simulate_cases(*waves):
        for day in range(600):
            level = 2 + sum(
                height * math.exp(-(((day - peak) / 30) ** 2)) for peak, height in waves
            )
            seasonality = 0.4 if day % 7 == 0 else 1.1
            yield float(round(level * seasonality * rng.lognormvariate(0, 0.25)))

    rows = make_daily_series(
        "Vexland",
        "new_cases",
        simulate_cases((100, 90), (280, 50_000), (450, 700), (620, 900)),
    )
    rows[300]["location"] = "VEXLAND"
    rows += make_daily_series(
        "Quiet", "new_cases", simulate_cases()
    ) + make_daily_series("Spared", "new_cases", [0.0, None, 0.0])
    waves = (
        epidemic_waves(make_input_df(spark, "daily_cases", rows))
        .orderBy("location", "wave")
        .collect()
    )

    assert [wave.location for wave in waves] == ["Quiet"] + ["Vexland"] * 4
    assert [wave.ongoing for wave in waves[1:]] == [False, False, False, True]
    assert waves[0].start_date == date(2020, 1, 1)
    for wave, peak in zip(waves[1:], [100, 280, 450, 599]):
        assert abs((wave.peak_date - START.date()).days - peak) <= 10


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir", "empty_dir"])
def test_waves_cover_all_cases_without_overlap(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    totals = []
    all_waves = (
        queries.epidemic_waves(spark, data_dir).orderBy("location", "wave").collect()
    )
    for location, group in groupby(all_waves, lambda wave: wave.location):
        waves = list(group)
        assert [wave.wave for wave in waves] == list(range(1, len(waves) + 1))
        assert all(wave.start_date <= wave.peak_date <= wave.end_date for wave in waves)
        assert all(
            first.end_date < second.start_date for first, second in pairwise(waves)
        )
        totals.append((location.lower(), sum(wave.cases or 0 for wave in waves)))
    _, expected = run_sql(
        data_dir,
        """SELECT country, sum(cases) FROM (
               SELECT lower(location) AS country, date, max(new_cases) AS cases
               FROM daily_cases WHERE continent IS NOT NULL GROUP BY ALL)
           GROUP BY ALL HAVING max(cases) > 0""",
    )
    assert_same_rows(totals, expected)


def test_revision_impact_reports_corrections_additions_and_retractions(spark):
    cases = make_daily_series(
        "Vexland", "new_cases", [10.0, 20.0, 30.0], new_deaths="1"
    )
    revised = make_daily_series(
        "Vexland", "new_cases", [15.0, 0.0, None, 7.0], new_deaths="3"
    )
    revisions = [
        revised[day]
        | {"revision_id": revision_id, "revised_at": START, "retracted": retracted}
        for revision_id, (day, retracted) in enumerate(
            [(0, True), (0, False), (1, True), (3, False)]
        )
    ]
    input_dfs = make_input_df(spark, "daily_cases", cases + cases[:1]), make_input_df(
        spark, "case_revisions", revisions
    )
    assert rows_of(revision_impact(*input_dfs)) == [
        ("Vexland", 1, 1, 1, -5.0 - 20 + 7, 1 - 1 + 3)
    ]


def test_continent_totals_forward_fill_country_gaps(spark, tmp_path):
    rows = make_daily_series("Vexland", "total_deaths", [None, "5", None, "4"])
    rows += make_daily_series("QUORRA", "total_deaths", [None, None, "10"])
    rows += make_daily_series("Quorra", "total_deaths", [None, None, "12"])
    totals_df = queries.continent_daily_deaths(
        spark, write_inputs(tmp_path, daily_cases=rows)
    )
    assert [row[2:] for row in sorted(rows_of(totals_df))] == [
        (0, 0),
        (5, 1),
        (17, 2),
        (16, 2),
    ]


def test_detects_known_lag_and_excludes_constant_series(spark):
    counts = random.Random(1).choices(range(1, 50), k=90)
    rows = make_daily_series("Vexland", "new_cases", [50.0 * count for count in counts])
    rows += make_daily_series(
        "Vexland", "new_deaths", [None] * 9 + list(map(str, counts))
    )
    rows += make_daily_series(
        "Flat", "new_deaths", list(map(str, counts)), new_cases=0.1
    )
    lags_df = case_death_lag(make_input_df(spark, "daily_cases", rows * 2))
    assert_same_rows(rows_of(lags_df), [("Vexland", 9, 90, 1.0, 2.0)])


def test_repaired_series_keeps_earliest_longest_non_decreasing_subsequence(spark):
    rng, rows, expected = random.Random(2), [], []
    for location in map(str, range(150)):
        values = rng.choices([None, None, -1, 0, 3, 3, 5, 8, 10**12], k=9)
        rows += make_daily_series(location, "total_boosters", list(map(str, values)))
        valid_days = [
            day for day, value in enumerate(values) if value is not None and value >= 0
        ]
        candidates = (
            days
            for size in range(len(valid_days), -1, -1)
            for days in combinations(valid_days, size)
        )
        anchor_days = next(
            c for c in candidates if all(values[a] <= values[b] for a, b in pairwise(c))
        )
        series = [(day, float(values[day]), None) for day in anchor_days[:1]]
        for start, end in pairwise(anchor_days):
            slope = (values[end] - values[start]) / (end - start)
            series += [
                (d, values[start] + slope * (d - start), slope)
                for d in range(start + 1, end + 1)
            ]
        for day, *metrics in series:
            source = (
                "reported"
                if day in anchor_days
                else "replaced" if day in valid_days else "filled"
            )
            expected.append(
                (location, "total_boosters", START + timedelta(day), source, *metrics)
            )
    vaccinations_df = make_input_df(spark, "daily_vaccinations", rows * 2)
    assert_same_rows(rows_of(repaired_series(vaccinations_df)), expected)
    assert repaired_series(vaccinations_df.limit(0)).collect() == []
