"""The change feed as a stream: validate each micro-batch and keep its winning changes.

Change files are read with Structured Streaming's file source. Each micro-batch keeps the
latest accepted change per address and the rejected ones with their reasons. Publishing
takes the latest of all batches per address and applies it to the starting register with
the same upsert as the batch job, as a new version. So late changes lose, replayed ones
change nothing, and the register does not depend on how the feed was split.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adresko.operators import changes
from adresko.operators.model import denormalize
from adresko.operators.staging import stage_addresses
from adresko.schema import SOURCE_COLUMNS
from adresko.session import written
from adresko.sources.registry_io import read_registry, write_changes
from adresko.streaming.batches import FILE_AGE, all_batches, put_batch, run_batches

CHANGE_SCHEMA = "change_seq long, change_ts timestamp, " + ", ".join(f"{c} string" for c in SOURCE_COLUMNS)


def keep_changes(batch: DataFrame, batch_id: int, base: str, postal_ref: DataFrame, boxes: DataFrame) -> None:
    """Store the winners and the rejected changes of one micro-batch."""
    rows = written(changes.validate_changes(stage_addresses(changes.distinct_changes(batch)), postal_ref, boxes), "validated")
    put_batch(rows.where(~F.col("accepted")), base, "rejects", batch_id)
    put_batch(changes.latest_per_id(rows.where("accepted"), "change_ts", "change_seq"), base, "winners", batch_id)


def start_change_feed(
    spark: SparkSession, source_dir: str, base: str, checkpoint: str, postal_ref: DataFrame, boxes: DataFrame
) -> StreamingQuery:
    """Process every change file in ``source_dir`` that the checkpoint has not seen, oldest first."""
    # An empty batch gives the tables their columns, also when no file ever comes.
    keep_changes(spark.createDataFrame([], CHANGE_SCHEMA), -1, base, postal_ref, boxes)
    stream = spark.readStream.schema(CHANGE_SCHEMA).option("maxFilesPerTrigger", 1).option("maxFileAge", FILE_AGE).parquet(source_dir)
    return run_batches(stream, checkpoint, lambda df, n: keep_changes(df, n, base, postal_ref, boxes))


def publish_changes(
    spark: SparkSession, base: str, start: str, at: dt.datetime | str = changes.DEFAULT_CHANGE_TIME
) -> str:
    """Apply all changes received so far to the register version ``start``; the new version's path."""
    winners = written(changes.latest_per_id(all_batches(spark, base, "winners"), "change_ts", "change_seq"), "winners")
    reg, _ = changes.upsert_changes(read_registry(spark, start), winners, at)
    return write_changes(reg, start, extra={"applied": winners.select("id", F.col("change_seq").alias("last_change_seq"))})


def published_addresses(spark: SparkSession, version: str) -> DataFrame:
    """The version's addresses with the sequence number of the change applied to each."""
    applied = spark.read.parquet(f"{version}/applied")
    columns = ["id", "numero", "rep", "code_postal", "code_insee", "lon", "lat", "type_position", "certification_commune", "cad_parcelles"]
    return denormalize(read_registry(spark, version), columns).join(applied, "id", "left").select(*columns, "last_change_seq")
