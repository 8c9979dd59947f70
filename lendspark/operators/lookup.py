"""Looking up a list of keys in a table that is much larger than the list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
WORDS = 16  # 64-bit words in a row of the bit table


def likely_named(table: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``table`` without most of the rows whose ``key`` is not in the one column of ``keys``.

    A join on the keys would shuffle the whole table once the list is too long
    to be sent to every task.  Two bytes a key can still be sent: each key sets
    the bit that its hash points to, and rows whose bit is not set are dropped
    where they lie.  No named row is lost, but about one in sixteen of the others
    stays, so an exact join has to follow.
    """
    name = keys.columns[0]
    keys = keys.where(F.col(name).isNotNull())
    blocks = keys.count() * BITS_PER_KEY // (64 * WORDS) + 1

    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(blocks * 64 * WORDS))

    block, word, bit = "_place div {0}".format(64 * WORDS), f"_place div 64 % {WORDS}", "cast(_place % 64 as int)"
    # Dealt out first, so that places are shuffled and not half-filled words.
    places = keys.select(place(name).alias("_place")).withColumn("_block", F.expr(block)).repartition("_block")
    words = [F.coalesce(F.bit_or(F.when(F.expr(word) == i, F.expr(f"shiftleft(1L, {bit})"))), F.lit(0)) for i in range(WORDS)]
    bits = places.groupBy("_block").agg(F.array(*words).alias("_bits"))
    hit = (F.expr(block) == F.col("_block")) & (F.expr(f"getbit(get(_bits, cast({word} as int)), {bit})") == 1)
    return table.withColumn("_place", place(key)).join(F.broadcast(bits), hit, "left_semi").drop("_place")
