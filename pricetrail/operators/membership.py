"""Dropping rows that an exact join would drop later, before they cost anything."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has 64 times as many bits: at most a few MB, whatever the tables' size.
FILTER_WORDS = 1 << 18


def _place(key: str, words: int) -> tuple[Column, Column]:
    """The word of the filter that speaks for a key, and the key's bit in it."""
    spread = f"xxhash64(bigint({key}))"
    return F.expr(f"pmod({spread}, {words})"), F.expr(f"shiftleft(1L, int(shiftrightunsigned({spread}, 58)))")


def perhaps_in(rows: DataFrame, wanted: DataFrame, key: str, words: int = FILTER_WORDS) -> DataFrame:
    """The rows whose ``key``, a whole number, is in ``wanted``, and perhaps a few more.

    A Bloom filter with one hash function: keys set bits in at most ``words``
    words, which every task gets.  Its size is fixed, so the plan is the same
    for any number of keys; if very many are wanted, more others pass, and the
    caller's exact join removes them.
    """
    word, bit = _place(key, words)
    filled = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    passes = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0)
    return rows.join(F.broadcast(filled), passes, "left_semi")
