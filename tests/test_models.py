"""Check fitted models for accuracy on held-out data and for target leakage."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyworks.epidemic.forecast import case_forecast
from tallyworks.installments import queries as installments
from tallyworks.installments.recovery import recovery_forecast
from tallyworks.installments.risk import default_risk_scores
from tallyworks.installments.segments import FEATURE_COLUMNS, payer_segments
from tallyworks.installments.terms import CONTRACT_KEY
from tallyworks.properties.prices import repeat_sales_price_index
from tallyworks.properties.valuation import sale_price_estimates
from tallyworks.sources.inputs import read_input, read_inputs
from tests.support import assert_same_rows, make_input_df, rows_of, run_sql

INPUT_FIXTURES = ["sample_dir", "large_dir", "awkward_dir", "empty_dir"]

VALID_CONTRACT_FILTER = "date_purch IS NOT NULL AND qu_inst > 0 AND inst > 0"


@pytest.fixture(autouse=True, scope="module")
def observed_session(spark):
    """Use an Observation first: models that reference the session then can't be serialized."""
    spark.range(1).observe(Observation(), F.count("*")).collect()


@pytest.mark.parametrize("inputs", INPUT_FIXTURES)
def test_default_risk_separates_defaulters(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    _, expected_labels = run_sql(
        data_dir,
        f"""SELECT merchant_id, contract_number,
                   (inst::BIGINT * (least(qu_inst, 6) - 2) >= coalesce(sum(payment)
                        FILTER (date_diff('month', date_purch, date_payment) <= 5), 0))::INT
            FROM installment_plan LEFT JOIN payments USING (merchant_id, contract_number)
            WHERE {VALID_CONTRACT_FILTER} AND date_purch BETWEEN DATE '2019-05-01' AND DATE '2019-11-30'
            GROUP BY merchant_id, contract_number, inst, qu_inst""",
    )
    result_df = installments.default_risk_scores(spark, data_dir)
    assert_same_rows(rows_of(result_df.drop("risk")), expected_labels)
    scores_pdf = result_df.toPandas()
    assert scores_pdf.risk.between(0, 1).all()
    if len(scores_pdf) >= 1000:
        n_positive = scores_pdf.defaulted.sum()
        n_negative = (1 - scores_pdf.defaulted).sum()
        positive_ranks = scores_pdf.risk.rank()[scores_pdf.defaulted == 1]
        auc = (positive_ranks.sum() - n_positive * (n_positive + 1) / 2) / (
            n_positive * n_negative
        )
        assert auc >= 0.72
        assert abs(scores_pdf.risk.mean() - scores_pdf.defaulted.mean()) <= 0.05


def test_default_risk_ignores_later_payments_of_scored_contracts(spark, sample_dir):
    plans_df, payments_df = read_inputs(
        spark, sample_dir, "installment_plan", "payments"
    )
    phones_df = read_input(spark, sample_dir, "phones")
    after_cutoff = "date_purch >= '2019-05-01' AND date_payment > last_day(add_months(date_purch, 1))"
    truncated_df = payments_df.join(plans_df, CONTRACT_KEY).where(
        f"NOT ({after_cutoff})"
    )
    full_scores, truncated_scores = (
        default_risk_scores(plans_df, df, phones_df).sort(CONTRACT_KEY).toPandas()
        for df in (payments_df, truncated_df.select(payments_df.columns))
    )
    assert full_scores.defaulted.sum() < truncated_scores.defaulted.sum()
    np.testing.assert_allclose(full_scores.risk, truncated_scores.risk, atol=1e-6)


def test_default_risk_is_one_half_without_training_data(spark):
    plan = {"merchant_id": 1, "contract_number": 1, "qu_inst": 6, "inst": 10}
    plans_df = make_input_df(
        spark, "installment_plan", [plan | {"date_purch": date(2019, 6, 1)}]
    )
    empty_dfs = [make_input_df(spark, name, []) for name in ("payments", "phones")]
    assert rows_of(default_risk_scores(plans_df, *empty_dfs)) == [(1, 1, 1, 0.5)]


@pytest.mark.parametrize("inputs", INPUT_FIXTURES)
def test_payer_segments_are_compact_clusters(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    _, expected_features = run_sql(
        data_dir,
        f"""SELECT merchant_id, contract_number,
                   count(DISTINCT last_day(date_payment)) FILTER (
                       date_diff('month', date_purch, date_payment) BETWEEN 0 AND qu_inst - 1
                   ) / qu_inst,
                   least(1, coalesce(sum(payment), 0) / qu_inst / inst),
                   least(1, coalesce(max(payment), 0) / qu_inst / inst)
            FROM installment_plan
            LEFT JOIN (FROM payments WHERE payment > 0 AND date_payment <= DATE '2020-04-30')
                USING (merchant_id, contract_number)
            WHERE {VALID_CONTRACT_FILTER} AND date_diff('month', date_purch, DATE '2020-04-30') >= qu_inst
            GROUP BY merchant_id, contract_number, inst, qu_inst""",
    )
    result_df = installments.payer_segments(spark, data_dir)
    assert_same_rows(rows_of(result_df.drop("segment")), expected_features)
    pdf = result_df.toPandas()
    assert (pdf.groupby(FEATURE_COLUMNS).segment.nunique() == 1).all()
    if len(pdf.drop_duplicates(FEATURE_COLUMNS)) >= 100:
        points = pdf[FEATURE_COLUMNS].to_numpy()
        centroids = pdf.groupby("segment")[FEATURE_COLUMNS].mean()
        assert (
            list(centroids.index) == [0, 1, 2, 3]
            and centroids.regularity.is_monotonic_decreasing
        )
        squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
        inertia = squared_distances[np.arange(len(pdf)), pdf.segment].sum()
        assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.98
        assert inertia <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()


def test_nearly_identical_payers_form_four_segments(spark):
    features_df = (
        spark.range(150)
        .select(F.lit(1.0), F.lit(1.0), 0.1 + F.col("id") / 10**7)
        .toDF(*FEATURE_COLUMNS)
    )
    assert set(rows_of(payer_segments(features_df), "segment")) == {
        (0,),
        (1,),
        (2,),
        (3,),
    }


@pytest.mark.parametrize("inputs", INPUT_FIXTURES)
def test_recovery_forecast_beats_schedule_baseline(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    _, expected = run_sql(
        data_dir,
        f"""SELECT merchant_id, contract_number,
                   (qu_inst::BIGINT * inst - coalesce(sum(payment) FILTER (
                       booked_at < DATE '2020-05-01'), 0))::BIGINT AS balance,
                   least(1, greatest(0, sum(payment) FILTER (
                       booked_at::DATE BETWEEN '2020-05-01' AND '2020-07-31') / balance)),
                   least(1, inst / balance * least(3, greatest(0,
                       qu_inst - date_diff('month', date_purch, DATE '2020-05-01'))))
            FROM installment_plan LEFT JOIN payments USING (merchant_id, contract_number)
            WHERE {VALID_CONTRACT_FILTER} AND date_purch <= DATE '2020-04-30'
            GROUP BY merchant_id, contract_number, inst, qu_inst, date_purch
            HAVING balance > 0""",
    )
    result = rows_of(installments.recovery_forecast(spark, data_dir))
    assert_same_rows([row[:4] for row in result], [row[:4] for row in expected])
    assert all(0 <= row[4] <= 1 for row in result)
    if len(result) >= 2000:
        errors, baseline_errors = (
            np.array([row[4] - row[3] for row in rows]) for rows in (result, expected)
        )
        assert (errors**2).mean() <= 0.88 * (baseline_errors**2).mean() and abs(
            errors.mean()
        ) <= 0.03


def test_recovery_forecast_ignores_data_after_report_date(spark, sample_dir):
    plans_df, payments_df = read_inputs(
        spark, sample_dir, "installment_plan", "payments"
    )
    truncated_dfs = plans_df.where("date_purch < '2020-05-01'"), payments_df.where(
        "booked_at < '2020-05-01'"
    )
    with_future, without_future = (
        rows_of(
            recovery_forecast(*dfs, date(2020, 4, 30)), *CONTRACT_KEY, "forecast_share"
        )
        for dfs in ((plans_df, payments_df), truncated_dfs)
    )
    assert np.allclose(sorted(with_future), sorted(without_future), rtol=0, atol=1e-4)


def test_identical_payers_form_one_segment(spark):
    features_df = spark.range(5).select(
        *(F.lit(0.5).alias(name) for name in FEATURE_COLUMNS)
    )
    assert rows_of(payer_segments(features_df), "segment") == [(0,)] * 5


@pytest.mark.parametrize("inputs", INPUT_FIXTURES)
def test_price_estimates_beat_median_baseline(spark, request, inputs):
    sales_df = read_input(spark, request.getfixturevalue(inputs), "property_sales")
    result_df = sale_price_estimates(sales_df)
    holdout_df = sales_df.where("year(sale_date) >= 2019").select(
        "unique_id", "sale_price"
    )
    assert_same_rows(rows_of(result_df.drop("estimated_price")), rows_of(holdout_df))
    pdf = result_df.toPandas()
    assert (np.isfinite(pdf.estimated_price) & (pdf.estimated_price > 0)).all()
    priced_pdf = pdf[pdf.sale_price >= 1000]
    if len(priced_pdf) >= 500:
        train_df = sales_df.where("year(sale_date) < 2019 AND sale_price >= 1000")
        median = train_df.select(F.median("sale_price")).first()[0]
        model_error, baseline_error = (
            np.abs(np.log(estimate / priced_pdf.sale_price)).mean()
            for estimate in (priced_pdf.estimated_price, median)
        )
        assert model_error <= 0.85 * baseline_error


def test_price_estimates_ignore_holdout_prices(spark, sample_dir):
    sales_df = read_input(spark, sample_dir, "property_sales")
    masked_df = sales_df.withColumn(
        "sale_price", F.expr("if(year(sale_date) < 2019, sale_price, NULL)")
    )
    estimate_dfs = [
        sale_price_estimates(df).drop("sale_price") for df in (sales_df, masked_df)
    ]
    assert_same_rows(*map(rows_of, estimate_dfs))


@pytest.mark.parametrize("inputs", INPUT_FIXTURES)
def test_case_forecast_beats_recent_mean_baseline(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    _, expected = run_sql(
        data_dir,
        """WITH days AS (
               SELECT location, date, greatest(max(new_cases), 0) AS actual,
                      date_diff('day', date, max(date) OVER ()) AS age
               FROM daily_cases WHERE continent IS NOT NULL AND new_cases IS NOT NULL
               GROUP BY location, date)
           SELECT location, date, actual, usual FROM days
           JOIN (SELECT location, avg(actual) AS usual FROM days WHERE age BETWEEN 7 AND 34
                 GROUP BY ALL HAVING count(*) >= 14) USING (location)
           WHERE age < 7""",
    )
    result_df = case_forecast(read_input(spark, data_dir, "daily_cases"))
    assert_same_rows(rows_of(result_df.drop("forecast")), [row[:3] for row in expected])
    pdf = result_df.toPandas()
    assert (np.isfinite(pdf.forecast) & (pdf.forecast >= 0)).all()
    if len(pdf) >= 200:
        log_actual, log_recent_mean = np.log1p([row[2:] for row in expected]).T
        baseline_error = np.abs(log_recent_mean - log_actual).mean()
        assert (
            np.abs(np.log1p(pdf.forecast) - np.log1p(pdf.actual)).mean()
            <= 0.95 * baseline_error
        )


def test_case_forecast_ignores_holdout_week(spark, sample_dir):
    cases_df = read_input(spark, sample_dir, "daily_cases")
    in_last_week = F.datediff(cases_df.select(F.max("date")).scalar(), "date") < 7
    perturbed_df = cases_df.withColumn(
        "new_cases", F.col("new_cases") + in_last_week.cast("int") * 1e6
    )
    assert_same_rows(
        *(rows_of(case_forecast(df).drop("actual")) for df in (cases_df, perturbed_df))
    )


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir"])
def test_price_index_matches_least_squares_fit_on_all_pairs(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    _, pairs = run_sql(
        data_dir,
        """WITH counted AS (
               FROM property_sales
               WHERE parcel_id IS NOT NULL AND sale_date IS NOT NULL AND sale_price >= 1000
               QUALIFY unique_id = min(unique_id) OVER (PARTITION BY parcel_id, sale_date::DATE))
           SELECT year(lag(sale_date) OVER w) AS bought, year(sale_date) AS sold,
                  ln(sale_price / lag(sale_price) OVER w)
           FROM counted WINDOW w AS (PARTITION BY parcel_id ORDER BY sale_date)
           QUALIFY bought <> sold""",
    )
    pairs = pd.DataFrame(pairs, columns=["bought", "sold", "growth"])
    years = sorted({*pairs.bought, *pairs.sold})
    design_matrix = np.array(
        [1 * (pairs.sold == year) - (pairs.bought == year) for year in years]
    ).T
    price_index = 100 * np.exp(
        [0, *np.linalg.lstsq(design_matrix[:, 1:], pairs.growth)[0]]
    )
    expected = list(
        zip(years, np.abs(design_matrix).sum(axis=0).tolist(), price_index.tolist())
    )
    result_df = repeat_sales_price_index(read_input(spark, data_dir, "property_sales"))
    assert_same_rows(rows_of(result_df), expected)


def test_price_index_is_null_for_years_disconnected_from_base_year(spark):
    records = [("A", 2013, 1e3), ("A", 2016, 4e3), ("B", 2015, 5e3), ("B", 2016, 1e4)]
    records += [("C", 2014, 1e3), ("C", 2017, 9e3)]
    sales = [
        {
            "unique_id": i,
            "parcel_id": parcel_id,
            "sale_date": datetime(year, 6, 1),
            "sale_price": price,
        }
        for i, (parcel_id, year, price) in enumerate(records)
    ]
    result_df = repeat_sales_price_index(make_input_df(spark, "property_sales", sales))
    assert_same_rows(
        rows_of(result_df),
        [
            (2013, 1, 100.0),
            (2014, 1, None),
            (2015, 1, 200.0),
            (2016, 2, 400.0),
            (2017, 1, None),
        ],
    )
    no_pairs_df = repeat_sales_price_index(
        make_input_df(spark, "property_sales", sales[:1])
    )
    assert no_pairs_df.dtypes == result_df.dtypes and no_pairs_df.isEmpty()
