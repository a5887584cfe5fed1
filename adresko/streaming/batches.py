"""Tables that a stream adds to batch by batch, and files as they arrive.

Each micro-batch has a folder of its own in every table, written by its number. A batch that
is retried after a stop writes the same folder again, so nothing is lost or counted twice.
What the stream has found is then a plain query over all batches, which does not depend on
how the input was split or in which order it came.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: By default the file source skips files that are a week older than the newest one it has
#: seen. Deliveries can come later than that, so it is told to wait a hundred years.
FILE_AGE = "36500d"

#: Every batch costs some fixed work, so it takes files up to this size together. Very many
#: small deliveries then need as few batches as a few large ones.
BYTES_PER_BATCH = 4 * 1024**3


def put_batch(rows: DataFrame, base: str, table: str, batch_id: int) -> None:
    """Write the rows that one micro-batch adds to ``table``."""
    rows.write.mode("overwrite").parquet(f"{base}/{table}/batch={batch_id}")


def all_batches(spark: SparkSession, base: str, table: str, before: int | None = None) -> DataFrame:
    """The rows of all micro-batches, or of those with a smaller number than ``before``."""
    rows = spark.read.parquet(f"{base}/{table}")
    return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")


def run_batches(stream: DataFrame, checkpoint: str, work: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Give what has arrived since the checkpoint to ``work``, batch by batch, then stop."""
    return stream.writeStream.foreachBatch(work).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def arriving_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the paths of new files under ``folder``, each once; contents are not read.

    A batch takes ``files_per_batch`` files, or without it as many as ``BYTES_PER_BATCH`` holds.
    """
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", True)
    reader = reader.option("maxFileAge", FILE_AGE)
    most = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    return reader.option(*most).load(folder).select("path")


def paths_of(batch: DataFrame) -> list[str]:
    """The paths of one micro-batch: one short text for each of its files."""
    return [r.path for r in batch.collect()]
