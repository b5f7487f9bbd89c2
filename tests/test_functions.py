"""Edge-case tests for the shared column expressions."""

import calendar
from datetime import date, timedelta

from pyspark.sql import functions as F

from tallyworks.functions.dates import (
    add_months_stepwise,
    format_report_date,
    month_index,
    month_index_of,
    month_start,
)
from tallyworks.functions.numbers import parse_counter, percentage
from tallyworks.functions.text import normalize_text
from tests.support import rows_of, settings


def evaluate(spark, expression, schema, inputs):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    results = spark.createDataFrame(rows, schema).select(expression).collect()
    return {value: result for value, (result,) in zip(inputs, results, strict=True)}


def test_parse_counter_returns_integer_or_null(spark):
    valid = {"12": 12, " 12  ": 12, "+012": 12, "-3": -3, "9" * 15: 10**15 - 1}
    invalid = [
        None,
        "",
        " ",
        "n/a",
        "1,204",
        "1204.0",
        "12\n",
        "\t12",
        "- 3",
        "1" * 16,
        "١٢",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, parse_counter("text"), "text string", expected) == expected


def test_percentage_rounds_half_away_from_zero(spark):
    expected = {(1, 3): 33.33, (1, 800): 0.13, (-1, 800): -0.13, (5, 4): 125.0}
    expected |= dict.fromkeys([(1, 0), (None, 3), (1, None)])
    assert evaluate(spark, percentage("a", "b"), "a long, b long", expected) == expected


def test_normalize_text_collapses_spaces_but_preserves_tabs(spark):
    expected = {"  1  élm   st ": "1 ÉLM ST", "a\t\tb": "A\t\tB", "   ": "", None: None}
    assert evaluate(spark, normalize_text("text"), "text string", expected) == expected


def test_formats_date_skipped_by_session_time_zone(spark):
    expected = {
        date(1994, 12, 31): "31.12.1994",
        date(2020, 4, 3): "03.04.2020",
        None: None,
    }
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        assert (
            evaluate(spark, format_report_date("day"), "day date", expected) == expected
        )


def test_month_index_round_trip(spark):
    days = [date(1969, 12, 31), date(1970, 1, 1), date(2020, 1, 31), date(2020, 2, 1)]
    indexes = evaluate(spark, month_index("day"), "day date", days)
    assert (
        list(indexes.values())
        == [month_index_of(day) for day in days]
        == [-1, 0, 600, 601]
    )
    month_starts = evaluate(spark, month_start(month_index("day")), "day date", days)
    assert month_starts == {day: day.replace(day=1) for day in days}


def test_add_months_stepwise_matches_iterative_reference(spark):
    def generate_schedule(day):
        for _ in range(40):
            yield day
            year = day.year + day.month // 12
            month = day.month % 12 + 1
            day = date(year, month, min(day.day, calendar.monthrange(year, month)[1]))

    days = [
        date(year, 1, 1) + timedelta(offset)
        for year in (2018, 2098)
        for offset in range(4 * 365)
    ]
    start_dates = [day for day in days if day.day >= 27]
    schedule_col = F.transform(
        F.sequence(F.lit(0), F.lit(39)),
        lambda months: add_months_stepwise(F.col("day"), months),
    )
    result = spark.createDataFrame([(day,) for day in start_dates], "day date").select(
        schedule_col
    )
    assert rows_of(result) == [(list(generate_schedule(day)),) for day in start_dates]
