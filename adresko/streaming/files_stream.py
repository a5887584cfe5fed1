"""Department files as streams: real CSV files, each read once when it arrives.

``start_file_feed`` validates the records of each file like changes and keeps, per address,
the accepted record of the newest file. Publishing applies them to the starting register,
stamped with the time of their file. ``start_raw_feed`` keeps the raw table current instead:
every department holds the records of its newest delivery.

The newest file is the one with the greatest (file time, name), and within a file the
greatest line number counts. An older file that arrives late therefore never overrides a
newer one, whatever the batches were. Lines and records that cannot be used are kept with
their reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adresko.operators import changes
from adresko.operators.model import denormalize
from adresko.operators.staging import stage_addresses
from adresko.session import written
from adresko.sources.department_files import classify_distinct_lines, quarantine, records_from_lines, write_raw_table
from adresko.sources.registry_io import read_registry, write_changes
from adresko.sources.text_files import read_paths
from adresko.streaming.batches import all_batches, arriving_files, paths_of, put_batch, run_batches


def _classified(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    return written(classify_distinct_lines(read_paths(spark, folder, paths)), "classified-lines")


def keep_records(spark: SparkSession, folder: str, paths: list[str], batch_id: int, base: str, postal_ref: DataFrame, boxes: DataFrame) -> None:
    """Store the winning records of the files at ``paths``, and what was set aside."""
    lines = _classified(spark, folder, paths)
    put_batch(quarantine(lines), base, "malformed", batch_id)
    records = records_from_lines(lines, "modified_at").drop("code_departement").withColumnRenamed("file_name", "source_file")
    ordered = stage_addresses(records).withColumn("file_order", F.struct("source_file", "line_no"))
    rows = written(changes.validate_changes(ordered, postal_ref, boxes), "validated")
    put_batch(rows.where(~F.col("accepted")), base, "rejects", batch_id)
    put_batch(changes.latest_per_id(rows.where("accepted"), "modified_at", "file_order"), base, "winners", batch_id)


def start_file_feed(
    spark: SparkSession, folder: str, base: str, checkpoint: str, postal_ref: DataFrame, boxes: DataFrame, files_per_batch: int | None = None
) -> StreamingQuery:
    """Process every file under ``folder`` that the checkpoint has not seen yet."""
    keep_records(spark, folder, [], -1, base, postal_ref, boxes)  # gives the tables their columns
    return run_batches(
        arriving_files(spark, folder, files_per_batch), checkpoint, lambda df, n: keep_records(spark, folder, paths_of(df), n, base, postal_ref, boxes)
    )


def publish_records(spark: SparkSession, base: str, start: str) -> str:
    """Apply the winning records of all files so far to the register version ``start``; the new version's path."""
    winners = written(changes.latest_per_id(all_batches(spark, base, "winners"), "modified_at", "file_order"), "winners")
    reg, _ = changes.upsert_changes(read_registry(spark, start), winners, F.col("modified_at"), ts="modified_at", seq="file_order")
    return write_changes(reg, start, extra={"applied": winners.select("id", "source_file")})


def published_addresses(spark: SparkSession, version: str) -> DataFrame:
    """The version's addresses with the file whose record each of them took."""
    applied = spark.read.parquet(f"{version}/applied")
    columns = ["id", "numero", "code_postal", "code_insee", "lon", "lat", "type_position", "certification_commune"]
    flat = denormalize(read_registry(spark, version), [*columns, "created_at", "updated_at"])
    return flat.join(applied, "id", "left").select(*columns, "source_file", "created_at", "updated_at")


def keep_newest_deliveries(spark: SparkSession, folder: str, paths: list[str], batch_id: int, base: str) -> None:
    """Replace the departments for which one of the files at ``paths`` is the newest delivery.

    A file without a good record replaces nothing. The choice is logged after the raw table
    is written, and a retried batch ignores its own log, so it decides alike.
    """
    lines = _classified(spark, folder, paths)
    put_batch(quarantine(lines), base, "malformed", batch_id)
    records = records_from_lines(lines, "modified_at")
    delivery = F.struct("modified_at", "file_name")
    newest = records.groupBy("code_departement").agg(F.max(delivery).alias("delivery"))
    if batch_id >= 0:
        earlier = all_batches(spark, base, "deliveries", before=batch_id).groupBy("code_departement").agg(F.max("delivery").alias("held"))
        held = earlier.withColumnRenamed("code_departement", "d")
        newest = newest.join(held, F.col("code_departement").eqNullSafe(F.col("d")), "left").where("held IS NULL OR delivery > held").select("code_departement", "delivery")
    newest = written(newest, "newest-deliveries")
    names = newest.select(F.col("delivery.file_name").alias("file_name"))
    write_raw_table(records.join(names, "file_name", "left_semi").drop("modified_at"), f"{base}/raw")
    put_batch(newest, base, "deliveries", batch_id)


def start_raw_feed(spark: SparkSession, folder: str, base: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the raw table under ``base`` current with the files that arrive under ``folder``."""
    keep_newest_deliveries(spark, folder, [], -1, base)  # gives the tables their columns
    return run_batches(arriving_files(spark, folder, files_per_batch), checkpoint, lambda df, n: keep_newest_deliveries(spark, folder, paths_of(df), n, base))
