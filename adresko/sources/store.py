"""Derived tables materialised once per input folder and session.

The staged rows and the normalised registry feed most jobs. Like a database that is
loaded once and then queried, they are written once per input folder to shared storage
under the session's checkpoint folder, and every later job reads the written tables:
a scan of typed Parquet instead of re-staging text and re-deriving the registry. The
written tables also cut long lineages, so a lost executor recomputes from them, not
from the raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adresko.operators.model import DEFAULT_BUILD_TIME, Registry, normalize
from adresko.operators.staging import stage_addresses
from adresko.session import freed_shuffles, scratch_path
from adresko.sources.registry_io import read_registry, write_registry
from adresko.sources.tables import read_table

_PATHS: dict[tuple, str] = {}


def _key(spark: SparkSession, data_dir: str, what: str) -> tuple:
    """Names a derived table by its input's files with their sizes and times, so that changed input is read anew."""
    source = f"{data_dir.rstrip('/')}/address_rows.parquet"
    files = spark.read.format("binaryFile").load(source).select("path", "length", F.unix_micros("modificationTime"))
    return (spark.sparkContext.applicationId, what, *sorted(map(tuple, files.collect())))


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged address rows of ``data_dir``, staged once and then read back."""
    key = _key(spark, data_dir, "staged")
    if key not in _PATHS:
        path = scratch_path(spark, "staged")
        rows = read_table(spark, data_dir, "address_rows")
        # Staging is work for all cores. Only files too few to occupy them are dealt out anew.
        if len(rows.inputFiles()) < spark.sparkContext.defaultParallelism:
            rows = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
        with freed_shuffles(spark):
            stage_addresses(rows).write.mode("errorifexists").parquet(path)
        _PATHS[key] = path
    return spark.read.parquet(_PATHS[key])


def registry(spark: SparkSession, data_dir: str) -> Registry:
    """The registry built from ``data_dir``'s address rows (stamped 2024-01-01), stored once."""
    return read_registry(spark, registry_version(spark, data_dir))


def registry_version(spark: SparkSession, data_dir: str) -> str:
    """The path of that registry's version, from which changes start."""
    key = _key(spark, data_dir, "registry")
    if key not in _PATHS:
        reg, _ = normalize(staged_rows(spark, data_dir), DEFAULT_BUILD_TIME)
        _PATHS[key] = write_registry(reg, scratch_path(spark, "registry"))
    return _PATHS[key]
