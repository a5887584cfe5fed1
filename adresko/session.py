"""Session settings that the jobs rely on, and a scratch location for lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC timestamps and adaptive execution, which re-plans
# joins as broadcasts from measured sizes, coalesces small shuffle partitions and
# splits skewed ones.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "adresko", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**REQUIRED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name one on shared storage; without it the job stops rather than
    write to a machine-local folder. Only a local-mode session that names none gets a
    fresh temporary folder, recorded in its settings so later jobs reuse it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    base = tempfile.mkdtemp(prefix="adresko-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", base)
    return base


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the session's checkpoint folder, for lineage cuts and outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext for checkpoint()."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir() or checkpoint_root(spark)


@contextmanager
def _settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def freed_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Writes in the ``with`` block delete their shuffle files as soon as they are done."""
    return _settings(spark, {SHUFFLE_CLEANUP: "true"})


def rows_at_once(spark: SparkSession, most: int) -> AbstractContextManager[None]:
    """Writes in the ``with`` block read Parquet and fill Arrow batches by so many rows.

    Spark takes thousands by default, which for rows of several megabytes is a whole file.
    """
    return _settings(spark, {"spark.sql.parquet.columnarReaderBatchSize": str(most), "spark.sql.execution.arrow.maxRecordsPerBatch": str(most)})


def _store(df: DataFrame, path: str, options: dict[str, str] | None = None) -> DataFrame:
    with freed_shuffles(df.sparkSession):
        df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written(df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """``df`` stored once in the shared checkpoint folder and read back.

    Later steps scan the stored rows instead of recomputing them, and a lost executor
    cannot take them along. The shuffle files of the write are no longer needed after it,
    so Spark is told to delete them at once. ``options`` go to the Parquet writer.
    """
    return _store(df, scratch_path(df.sparkSession, name), options)


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A form of ``written`` for steps that nothing reads after the ``with`` block.

    Their folders, which this block made itself, are deleted at its end. A result that
    goes on has to be stored by ``written`` before that.
    """
    paths: list[str] = []

    def step(df: DataFrame, name: str) -> DataFrame:
        paths.append(scratch_path(spark, name))
        return _store(df, paths[-1])

    try:
        yield step
    finally:
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
