"""Ingest the registry's CSV exports into merged sales, a cleaned Parquet table and a change feed.

All three jobs maintain the merged sales with patches, so a delivery writes only its own rows to
that table. The two cleaning jobs reprocess only the old and new parcels of a delivery's sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.groups import first_per_group
from tallyworks.operators.states import apply_changes
from tallyworks.properties.cleaning import clean_sales, finish_sales
from tallyworks.properties.upkeep import (
    SALE_KEY,
    SALES_LAYOUT,
    cleaned_changes,
    build_sale_corrections,
    get_final_corrections,
    with_group_hash,
)
from tallyworks.sources.deed_exports import parse_export_lines
from tallyworks.sources.inputs import read_input, stream_input
from tallyworks.sources.layout import Layout
from tallyworks.sources.published import is_published, open_table, publish_table
from tallyworks.sources.tables import Progress, Table
from tallyworks.sources.workspace import cached, create_work_folder
from tallyworks.streaming.runner import FILES_PER_BATCH, MicroBatch, StreamJob

REFRESHED_TABLE = "refreshed_sales"
# Every pass scans the merged sales, so batch as many deliveries as can be broadcast cheaply.
DELIVERIES_PER_PASS = 100_000


def upsert_property_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected sales from the CSV exports into a stored property table.

    The first run initializes the table from `property_sales`, and every run ingests the unprocessed
    export files. For each id, the latest valid line overwrites the exported columns and preserves
    the assessor columns. Each row tracks its source `line_id`, so replaying the same line or an
    older one is a no-op.
    """
    job = StreamJob(spark, output_dir, "merged_sales")
    line_stream = stream_input(spark, data_dir, "deed_export_lines", FILES_PER_BATCH)
    merged_table = _open_merged_sales(job, "", data_dir, by_kin=False)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(merged_table):
            with cached(_parse_as_single_step(batch.rows).drop("line_text")) as lines:
                corrections = build_sale_corrections(merged_table.read(), lines)
                merged_table.patch(corrections.drop("step"), SALE_KEY, batch.progress)

    job.run(line_stream, process_batch)
    return merged_table.read().drop("line_id")


def property_refresh_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Load, merge and clean new CSV exports, and publish the result as a plain Parquet table.

    Unprocessed lines are split into `deliveries` ranges of `line_id`. Each range is merged as in
    `upsert_property_sales`, and its old and new parcels are cleaned again. Plain Parquet can't be
    updated in place, so `refreshed_sales` is then rewritten with those changes;
    `property_change_feed` is cheaper for consumers that can apply changes themselves. Rejected
    lines are appended to `property_refresh/rejected_lines`.
    """
    folder = output_dir or create_work_folder(spark, "property-refresh")
    job = StreamJob(spark, folder, "property_refresh")
    line_stream = stream_input(spark, data_dir, "deed_export_lines", FILES_PER_BATCH)
    rejected_table = job.table("rejected_lines")
    merged_table = _open_merged_sales(job, "merged_sales", data_dir)

    def publish_if_missing() -> None:
        if not is_published(spark, folder, REFRESHED_TABLE):
            publish_table(
                clean_sales(merged_table.read().drop("line_id")),
                folder,
                REFRESHED_TABLE,
            )

    def process_delivery(delivery: DataFrame, progress: Progress) -> None:
        # Publishing is safe to retry as long as `merged_table` still holds the pre-delivery sales.
        stored = merged_table.read(hidden=True)
        with cached(_parse_as_single_step(delivery)) as lines:
            if rejected_table.progress != progress:
                rejected_table.append(
                    lines.filter("status = 'rejected'")[delivery.columns], progress
                )
            with cached(build_sale_corrections(stored, lines)) as corrections:
                if is_published(spark, folder, REFRESHED_TABLE):
                    _publish_changes(folder, stored, corrections)
                merged_table.patch(
                    corrections.select(stored.columns), SALE_KEY, progress
                )
        publish_if_missing()

    job.run_in_steps(
        line_stream,
        [rejected_table, merged_table],
        "line_id",
        deliveries,
        process_delivery,
    )
    publish_if_missing()
    return open_table(spark, folder, REFRESHED_TABLE)


def property_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a change feed of each CSV export's inserts, updates and deletes to the cleaned sales.

    A delivery consists of all lines with the same file name, and must be complete when a run first
    sees it. Deliveries are numbered in order of their lowest `line_id`. The first run writes the
    initial snapshot of the cleaned sales to `property_changes/initial_sales`, and every run appends
    the changes from new deliveries to `property_changes/changes`, up to 100,000 deliveries per
    pass. Deletes carry the old row; inserts and updates carry the new one. Use `replay_changes` to
    apply the feed to a copy of the table.
    """
    job = StreamJob(spark, output_dir, "property_changes")
    lines = read_input(spark, data_dir, "deed_export_lines")
    merged_table = _open_merged_sales(job, "merged_sales", data_dir)
    initial_table, delivery_log, feed_table = map(
        job.table, ["initial_sales", "deliveries", "changes"]
    )
    if not initial_table.exists:
        initial_table.replace(clean_sales(merged_table.read().drop("line_id")))

    # A pass commits to `delivery_log` first and `merged_table` last, so it reruns if interrupted.
    while delivery_log.progress != merged_table.progress or _number_next_deliveries(
        lines, delivery_log
    ):
        _process_deliveries(
            lines,
            delivery_log.last_written(),
            delivery_log.progress,
            merged_table,
            feed_table,
        )

    metadata_exprs = [
        "int(NULL) AS delivery_no",
        "string(NULL) AS file_name",
        "string(NULL) AS change",
    ]
    return feed_table.read_or_empty(
        like=initial_table.read().selectExpr(*metadata_exprs, "*")
    )


def replay_changes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all outstanding `property_change_feed` rows to a copy of the cleaned `sales`."""
    return apply_changes(
        sales, first_per_group(changes, SALE_KEY, [F.desc("delivery_no")]), SALE_KEY
    )


def _open_merged_sales(
    job: StreamJob, name: str, data_dir: str, by_kin: bool = True
) -> Table:
    """Open the job's merged sales table, initializing it from `property_sales` if needed.

    The layout supports lookups by id and, if `by_kin` is set, by group hash.
    """
    merged_table = job.table(
        name, layout=SALES_LAYOUT if by_kin else Layout(SALE_KEY, bloom=SALE_KEY)
    )
    if not merged_table.exists:
        sales = read_input(job.spark, data_dir, "property_sales")
        sales = sales.withColumn("line_id", F.lit(None).cast("bigint"))
        merged_table.replace(with_group_hash(sales) if by_kin else sales)
    return merged_table


def _parse_as_single_step(lines: DataFrame) -> DataFrame:
    return parse_export_lines(lines.withColumn("step", F.lit(1)))


def _publish_changes(folder: str, stored: DataFrame, corrections: DataFrame) -> None:
    with (
        cleaned_changes(stored, corrections, "line_id", finish_sales) as changes,
        cached(changes),
    ):
        if changes.count():
            current = open_table(stored.sparkSession, folder, REFRESHED_TABLE)
            publish_table(
                apply_changes(current, changes, SALE_KEY), folder, REFRESHED_TABLE
            )


def _number_next_deliveries(lines: DataFrame, delivery_log: Table) -> bool:
    """Number up to `DELIVERIES_PER_PASS` new deliveries, and return whether there were any."""
    file_ranges = lines.groupBy("file_name").agg(
        F.min("line_id").alias("first_line"), F.max("line_id").alias("last_line")
    )
    pending = file_ranges.join(
        delivery_log.read_or_empty(file_ranges), "file_name", "anti"
    )
    next_batch = pending.orderBy("first_line").limit(DELIVERIES_PER_PASS).toArrow()
    if not next_batch.num_rows:
        return False
    first_number = delivery_log.progress.get("delivery_no", 0) + 1
    numbers = list(range(first_number, first_number + next_batch.num_rows))
    log_entries = lines.sparkSession.createDataFrame(
        next_batch.append_column("delivery_no", [numbers])
    )
    delivery_log.append(log_entries.coalesce(1), {"delivery_no": numbers[-1]})
    return True


def _process_deliveries(
    lines: DataFrame,
    deliveries: DataFrame,
    progress: Progress,
    merged_table: Table,
    feed_table: Table,
) -> None:
    """Process the numbered `deliveries` in a single pass, with one step per delivery."""
    first_number, num_steps, first_line, last_line = deliveries.select(
        F.min("delivery_no"), F.count("*"), F.min("first_line"), F.max("last_line")
    ).first()
    step = (F.col("delivery_no") - (first_number - 1)).cast("int")
    file_steps = F.broadcast(deliveries.select("file_name", step.alias("step")))
    delivery_lines = lines.filter(F.col("line_id").between(first_line, last_line)).join(
        file_steps, "file_name"
    )
    stored = merged_table.read(hidden=True)
    with (
        cached(parse_export_lines(delivery_lines).drop("line_text")) as parsed,
        cached(build_sale_corrections(stored, parsed)) as corrections,
    ):
        if feed_table.progress != progress:
            with cleaned_changes(
                stored, corrections, "line_id", finish_sales, num_steps
            ) as changes:
                delivery_no = (F.col("step") + (first_number - 1)).alias("delivery_no")
                feed_rows = changes.join(file_steps, "step").select(
                    delivery_no, "file_name", *changes.columns
                )
                feed_table.append(feed_rows.drop("step"), progress)
        merged_table.patch(get_final_corrections(corrections), SALE_KEY, progress)
