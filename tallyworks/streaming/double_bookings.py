"""Alerts for duplicate bookings: the same amount booked on a contract repeatedly within minutes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.dates import month_index
from tallyworks.installments.terms import CONTRACT_KEY
from tallyworks.sources.inputs import stream_input
from tallyworks.sources.tables import Table, month_partition_expr
from tallyworks.streaming.runner import FILES_PER_BATCH, MicroBatch, StreamJob

DUPLICATE_BOOKING_KEY = [*CONTRACT_KEY, "payment"]
BURST_KEY = [*DUPLICATE_BOOKING_KEY, "first_booked_at"]

# Maximum gap between consecutive bookings in the same burst (session).
SESSION_GAP_MINUTES = 30

# Bursts are partitioned by month. The few that span multiple months go to a dedicated partition.
MULTI_MONTH_PARTITION = -(10**9)
PARTITION_EXPR = "IF({0} = {1}, {0}, {2})".format(
    month_partition_expr("first_booked_at"),
    month_partition_expr("last_booked_at"),
    MULTI_MONTH_PARTITION,
)


def stream_double_booking_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of bursts with two or more bookings of one positive amount on one contract.

    Streaming session windows are closed by a watermark and would drop late rows. Instead, every
    burst, even a single row, is stored as a time span that a later batch can extend or merge with
    an adjacent one.
    """
    job = StreamJob(spark, output_dir, "double_bookings")
    bursts_table = job.table("bursts", PARTITION_EXPR)
    alerts_table = job.table("alerts", PARTITION_EXPR)
    bookings = (
        stream_input(spark, data_dir, "payments", files_per_batch)
        .select(*DUPLICATE_BOOKING_KEY, "booked_at")
        .dropna()
        .filter("payment > 0")
    )
    job.run(bookings, lambda batch: _process_batch(batch, bursts_table, alerts_table))
    return alerts_table.read()


def _process_batch(batch: MicroBatch, bursts_table: Table, alerts_table: Table) -> None:
    if not batch.is_new_to(alerts_table):
        return
    partitions = _get_affected_partitions(batch.rows) if alerts_table.exists else None
    if batch.is_new_to(bursts_table):
        spans = _aggregate_into_spans(batch.rows)
        merged_spans = _merge_adjacent_spans(
            spans.unionByName(bursts_table.read_or_empty(spans, partitions))
        )
        bursts_table.replace(merged_spans, batch.progress, partitions)
    alerts_table.replace(
        bursts_table.read(partitions).filter("n_rows > 1"), batch.progress, partitions
    )


def _get_affected_partitions(bookings: DataFrame) -> set[int]:
    """Return the partitions of all bursts that these bookings could start, extend or merge."""
    months = F.array(
        *(
            month_index(F.col("booked_at") + gap)
            for gap in (-_session_gap(), _session_gap())
        )
    )
    month_rows = bookings.select(F.explode(months)).distinct().collect()
    return {MULTI_MONTH_PARTITION, *(month for (month,) in month_rows)}


def _session_gap() -> Column:
    return F.make_dt_interval(mins=F.lit(SESSION_GAP_MINUTES))


def _aggregate_into_spans(bookings: DataFrame) -> DataFrame:
    """Pre-aggregate bookings into fixed time buckets, each too short to contain a session break."""
    time_bucket = F.floor(
        (F.hour("booked_at") * 60 + F.minute("booked_at")) / SESSION_GAP_MINUTES
    )
    return (
        bookings.groupBy(
            *DUPLICATE_BOOKING_KEY, F.col("booked_at").cast("date"), time_bucket
        )
        .agg(
            F.min("booked_at").alias("first_booked_at"),
            F.max("booked_at").alias("last_booked_at"),
            F.count("*").alias("n_rows"),
        )
        .select(*BURST_KEY, "last_booked_at", "n_rows")
    )


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Merge spans that overlap or are within the session gap of each other."""
    span_start = F.col("first_booked_at")
    window = Window.partitionBy(*DUPLICATE_BOOKING_KEY).orderBy(span_start)
    max_previous_end = F.max("last_booked_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_apart", span_start > max_previous_end + _session_gap())
        .withColumn("burst", F.count_if("is_apart").over(window))
        .groupBy(*DUPLICATE_BOOKING_KEY, "burst")
        .agg(
            F.min(span_start).alias("first_booked_at"),
            F.max("last_booked_at").alias("last_booked_at"),
            F.sum("n_rows").alias("n_rows"),
        )
        .drop("burst")
    )
