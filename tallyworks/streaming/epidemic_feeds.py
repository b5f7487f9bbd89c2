"""Weekly totals and vaccination deltas computed from the daily report streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.epidemic.deltas import COUNT_TYPE, get_country_readings
from tallyworks.epidemic.places import (
    LOCATION_DATE_KEY,
    location_date_window,
    aggregate_daily_max,
)
from tallyworks.epidemic.trends import weekly_continent_totals
from tallyworks.functions.dates import in_months, month_index
from tallyworks.sources.inputs import stream_input
from tallyworks.sources.layout import Layout
from tallyworks.sources.tables import Table
from tallyworks.sources.workspace import cached
from tallyworks.streaming.runner import FILES_PER_BATCH, MicroBatch, StreamJob


def stream_weekly_continent_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain cases, deaths and fatality rate per continent and week, including late reports."""
    totals = weekly_continent_totals(
        stream_input(spark, data_dir, "daily_cases", files_per_batch)
    )
    job = StreamJob(spark, output_dir, "weekly_continent_totals")
    return job.keep_patched(totals, job.table("totals"), ["continent", "week_start"])


def stream_vaccination_deltas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the maximum first-dose reading and its delta for each country and day.

    A late reading is inserted in date order and also corrects the next date's delta. A small index
    table tracks the months in which each country has readings, so a batch reads only its own months
    and the nearest indexed month on either side, and upserts only the days that change.
    """
    job = StreamJob(spark, output_dir, "vaccination_deltas")
    months_table = job.table("months_with_readings")
    doses_table = job.table("first_doses", layout=Layout(sort_by=["date"]))

    def process_batch(batch: MicroBatch) -> None:
        batch_months = batch.rows.groupBy("location").agg(
            F.collect_set(month_index("date")).alias("months")
        )
        if batch.is_new_to(months_table):
            months_table.replace(
                _merge_location_months(
                    batch_months, months_table.read_or_empty(batch_months)
                ),
                batch.progress,
            )
        if not doses_table.exists:
            doses_table.replace(_get_changed_days(batch.rows), batch.progress)
        elif batch.is_new_to(doses_table):
            with cached(
                _with_adjacent_months(batch_months, months_table.read())
            ) as required_months:
                doses_table.patch(
                    _get_changes_in_months(required_months, batch.rows, doses_table),
                    LOCATION_DATE_KEY,
                    batch.progress,
                )

    vaccinations = stream_input(spark, data_dir, "daily_vaccinations", files_per_batch)
    readings = get_country_readings(vaccinations, "people_vaccinated").select(
        *LOCATION_DATE_KEY,
        F.col("reading").cast(COUNT_TYPE).alias("people_vaccinated"),
        F.lit(None).cast(COUNT_TYPE).alias("new_vacc"),
    )
    job.run(readings, process_batch)
    return doses_table.read()


def _merge_location_months(new: DataFrame, stored: DataFrame) -> DataFrame:
    months = F.sort_array(F.array_distinct(F.flatten(F.collect_list("months"))))
    return new.unionByName(stored).groupBy("location").agg(months.alias("months"))


def _with_adjacent_months(
    batch_months: DataFrame, location_months: DataFrame
) -> DataFrame:
    """Return each location's batch months plus the previous and next month with readings.

    A month included only as a predecessor can't change, so its `may_change` is false.
    """
    array_index = (
        F.array_position("months", F.col("touched")).cast("int") - 1 + F.col("step")
    )
    return (
        batch_months.select("location", F.explode("months").alias("touched"))
        .join(location_months, "location")
        .withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .groupBy("location", F.get("months", array_index).alias("month"))
        .agg((F.max("step") >= 0).alias("may_change"))
        .filter("month IS NOT NULL")
    )


def _get_changes_in_months(
    needed: DataFrame, readings: DataFrame, days: Table
) -> DataFrame:
    def filter_to_months(df: DataFrame, months_df: DataFrame) -> DataFrame:
        with_month_df = df.withColumn("month", month_index("date"))
        return with_month_df.join(months_df, ["location", "month"], "semi").drop(
            "month"
        )

    months = [month for (month,) in needed.select("month").distinct().collect()]
    stored_df = days.read().filter(in_months("date", months))
    changed_df = _get_changed_days(
        readings.unionByName(filter_to_months(stored_df, needed))
    )
    return filter_to_months(changed_df, needed.filter("may_change"))


def _get_changed_days(readings: DataFrame) -> DataFrame:
    """Return the days that are new or changed. Only stored input rows have a non-null delta."""
    reading = F.col("people_vaccinated")
    delta = F.col("new_vacc")
    daily_df = aggregate_daily_max(
        readings,
        people_vaccinated=reading,
        stored_reading=F.when(delta.isNotNull(), reading),
        stored_change=delta,
    )
    is_unchanged = reading.eqNullSafe(F.col("stored_reading")) & (
        delta == F.col("stored_change")
    )
    new_delta = (reading - F.lag(reading, 1, 0).over(location_date_window())).cast(
        COUNT_TYPE
    )
    return (
        daily_df.withColumn("new_vacc", new_delta)
        .filter(~is_unchanged)
        .select(readings.columns)
    )
