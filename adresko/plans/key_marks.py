"""Telling the rows that a set of keys cannot concern, without moving them.

An edit concerns few rows of a large table, yet a join with its keys moves the whole table.
Here each key sets one bit of a hashed range, and those bits go to every task. A row whose
bit is not set has none of the keys. The others may have one, so a join has to decide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each key: one in eight rows without any of the keys is taken for a possible one.
BITS_PER_KEY = 8
#: The most bits in all. With more keys than fit, more rows count as possible ones.
MOST_BITS = 2**28


def split_by_keys(rows: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """(rows that have none of the keys, rows that may have one), by ``column`` of both.

    ``keys`` is read twice, so it should be stored. Rows without a key can be on either side.
    """
    bits = min(max(64, keys.count() * BITS_PER_KEY), MOST_BITS)
    place = F.pmod(F.xxhash64(column), F.lit(bits))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marks = keys.select(word.alias("_word"), one.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_marks"))
    marked = rows.join(F.broadcast(marks), word == F.col("_word"), "left")
    possible = F.coalesce(F.getbit("_marks", bit), F.lit(0)) == 1
    return marked.where(~possible).select(*rows.columns), marked.where(possible).select(*rows.columns)
