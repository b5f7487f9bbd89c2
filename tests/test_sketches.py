"""Test that approximate aggregates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tallyworks.installments import queries as installments
from tallyworks.operators.summaries import frequent_values
from tallyworks.properties import queries as properties
from tests.support import rows_of, run_sql

INPUT_FIXTURES = ["large_dir", "awkward_dir", "empty_dir"]


def assert_percentiles(result_df, num_keys, percentiles, exact_rows):
    groups = {tuple(row[:-1]): sorted(row[-1]) for row in exact_rows}
    rows = rows_of(result_df)
    assert sorted(map(repr, groups)) == sorted(repr(row[:num_keys]) for row in rows)
    for row in rows:
        values, (n, *estimates) = groups[row[:num_keys]], row[num_keys:]
        assert n == len(values) and estimates == sorted(estimates)
        for percentile, estimate in zip(percentiles, estimates, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.01 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance
            )


@pytest.mark.parametrize("inputs", INPUT_FIXTURES)
def test_price_quantiles(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    _, exact_rows = run_sql(
        data_dir,
        """SELECT land_use, year(sale_date), list(sale_price) FROM property_sales
           WHERE sale_date IS NOT NULL AND sale_price IS NOT NULL GROUP BY ALL""",
    )
    result_df = properties.approx_price_quantiles(spark, data_dir)
    assert_percentiles(result_df, 2, [5, 25, 50, 75, 95], exact_rows)


@pytest.mark.parametrize("inputs", INPUT_FIXTURES)
def test_debt_quantiles(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    _, exact_rows = run_sql(
        data_dir,
        """WITH debts AS (
               SELECT merchant_id,
                      inst * least(qu_inst, date_diff('month', date_purch, DATE '2020-04-30') + 1)
                          - coalesce(sum(payment), 0) AS debt
               FROM installment_plan LEFT JOIN payments USING (merchant_id, contract_number)
               WHERE date_purch <= DATE '2020-04-30' AND qu_inst > 0 AND inst > 0
               GROUP BY merchant_id, contract_number, inst, qu_inst, date_purch)
           SELECT merchant_id, list(debt) FROM debts WHERE debt > 0 GROUP BY ALL""",
    )
    assert_percentiles(
        installments.approx_debt_quantiles(spark, data_dir), 1, [50, 90, 99], exact_rows
    )


@pytest.mark.parametrize("inputs", INPUT_FIXTURES)
def test_paying_clients(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    _, exact_rows = run_sql(
        data_dir,
        """SELECT ['month', 'merchant', '', 'total'][grouping(merchant_id, month) + 1],
                  merchant_id, month, count(*), count(DISTINCT client_id)
           FROM (SELECT *, date_trunc('month', date_payment)::DATE AS month FROM payments)
           JOIN installment_plan USING (merchant_id, contract_number)
           WHERE month IS NOT NULL AND payment > 0 AND client_id IS NOT NULL
           GROUP BY ROLLUP (merchant_id, month) HAVING count(*) > 0""",
    )
    exact_counts = {row[:4]: row[4] for row in exact_rows}
    rows = rows_of(installments.approx_paying_clients(spark, data_dir))
    assert len(rows) == len(exact_counts)
    errors = [
        (abs(row[4] - exact_counts[row[:4]]), exact_counts[row[:4]]) for row in rows
    ]
    assert all(error <= max(0.15 * exact, 5) for error, exact in errors)
    assert sum(error <= max(0.05 * exact, 2) for error, exact in errors) >= 0.95 * len(
        errors
    )


def test_frequent_values_includes_value_at_threshold_and_ignores_nulls(spark):
    # 10,000 values among 90,000 nulls: one occurs 100 times, one 99 times and the others once.
    df = spark.range(0, 100_000, numPartitions=7).selectExpr(
        """CASE WHEN id % 1000 = 0 THEN 'often'
                WHEN id % 1000 = 10 AND id > 1000 THEN 'not quite'
                WHEN id % 10 = 0 THEN string(id) END AS text"""
    )
    assert rows_of(frequent_values(df, ["text"], one_in=100)) == [
        ("text", "often", 10_000, 100)
    ]
