"""Positions and ranks over sorted data without funnelling a group into one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends each whole group to a
single task; when one group holds a third of the rows, that task holds a third of the
data. Here the rows are range-partitioned on (g, o) instead, so a large group spans
many partitions. Each partition numbers its own rows, a small table of per-partition
counts gives every (group, partition) its starting offset, and a join adds it back.

Range bounds come from a sample, so two runs of the same range partitioning can differ.
The partitioned rows are therefore stored once with their partition's number, and both
the rows and the offsets are read from that copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adresko.session import written

_PID = "__pid"
_LOCAL = "__local"
_OFFSET = "__offset"


def _ranged(df: DataFrame, groups: list[Column], order: list[Column]) -> DataFrame:
    """The rows of ``df`` with the number of the range partition that holds them."""
    return written(df.repartitionByRange(*groups, *order).withColumn(_PID, F.spark_partition_id()), "ranges")


def rank_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    name: str = "rank",
) -> DataFrame:
    """``df`` with ``name``: 1..n within each group in ``order``; equal keys get consecutive ranks."""
    groups = [F.col(c) for c in group_cols]
    sorted_rows = _ranged(df, groups, order)
    local_window = Window.partitionBy(_PID, *group_cols).orderBy(*order)
    numbered = sorted_rows.withColumn(_LOCAL, F.row_number().over(local_window))
    counts = numbered.groupBy(_PID, *group_cols).agg(F.max(_LOCAL).alias("__n"))
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(_OFFSET, F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    renamed = offsets.select(
        F.col(_PID).alias("__opid"),
        *[F.col(c).alias(f"__g{i}") for i, c in enumerate(group_cols)],
        _OFFSET,
    )
    cond = F.col(_PID) == F.col("__opid")
    for i, c in enumerate(group_cols):
        cond = cond & F.col(c).eqNullSafe(F.col(f"__g{i}"))
    joined = numbered.join(renamed, cond, "inner")
    helper = ["__opid", *[f"__g{i}" for i in range(len(group_cols))]]
    return joined.withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL)).cast("long")).drop(
        _PID, _LOCAL, _OFFSET, *helper
    )


def running_max_before(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    value_col: str,
    name: str,
) -> DataFrame:
    """``df`` with ``name``: the greatest ``value_col`` among earlier rows of the same group.

    NULL for a group's first row. Computed like the ranks: a running maximum inside
    each range partition, combined with the maxima of the group's earlier partitions.
    """
    sorted_rows = _ranged(df, [F.col(c) for c in group_cols], order)
    local_window = (
        Window.partitionBy(_PID, *group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    local = sorted_rows.withColumn("__local_max", F.max(value_col).over(local_window))
    part_max = local.groupBy(_PID, *group_cols).agg(F.max(value_col).alias("__part_max"))
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    earlier = part_max.withColumn("__earlier", F.max("__part_max").over(before)).select(
        F.col(_PID).alias("__opid"),
        *[F.col(c).alias(f"__g{i}") for i, c in enumerate(group_cols)],
        "__earlier",
    )
    cond = F.col(_PID) == F.col("__opid")
    for i, c in enumerate(group_cols):
        cond = cond & F.col(c).eqNullSafe(F.col(f"__g{i}"))
    joined = local.join(earlier, cond, "inner")
    helper = ["__opid", *[f"__g{i}" for i in range(len(group_cols))]]
    return joined.withColumn(name, F.greatest("__local_max", "__earlier")).drop(
        _PID, "__local_max", "__earlier", *helper
    )
