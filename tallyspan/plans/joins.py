"""Combining tables, above all a large and possibly skewed one with one that has few rows per key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tallyspan.plans.reuse import materialize
from tallyspan.session import get_shuffle_partitions
from tallyspan.settings import BROADCAST_BYTES

_WORD_BYTES = 8

# In a Bloom filter, each key sets this many bits of one word, and a word serves this many keys while there is room.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4


class LookupTable:
    """A table that is measured once and then joined in the way that suits its size.

    Measuring runs a job, so a costly ``table`` should be materialized first. Any further aggregates in
    ``totals`` are computed by the same job.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **totals: Column):
        self._table = table
        self._keys = list(keys)
        row_bytes = sum(
            _estimate_bytes(table[field.name], field.dataType) for field in table.schema
        )
        totals = {
            "n_rows": F.count("*"),
            "n_bytes": F.coalesce(F.sum(row_bytes), F.lit(0)),
            **totals,
        }
        self.totals = table.agg(
            *(total.alias(name) for name, total in totals.items())
        ).collect()[0]
        self.is_small = self.totals.n_bytes <= BROADCAST_BYTES.of(table.sparkSession)

    def join(
        self, rows: DataFrame, how: str = "inner", skewed: bool = True
    ) -> DataFrame:
        """Join ``rows``, on the left, with the table: by broadcast if it is small, else by a shuffle.

        If the rows may be ``skewed``, the shuffle is salted, which takes a pass over them to find the hot keys.
        """
        if self.is_small:
            return rows.join(F.broadcast(self._table), self._keys, how)
        if skewed:
            return _salted_join(rows, self._table, self._keys, how)
        return rows.join(self._table.hint("merge"), self._keys, how)

    def join_sparse(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """``join`` for wide rows of which few have a match: only those that ``sift`` lets through are shuffled."""
        keeps_unmatched = {
            "inner": False,
            "left_semi": False,
            "left": True,
            "left_anti": True,
        }[how]
        if self.is_small:
            return self.join(rows, how)
        likely, unmatched = self.sift(rows)
        joined = self.join(likely, how, skewed=False)
        return (
            joined.unionByName(unmatched, allowMissingColumns=True)
            if keeps_unmatched
            else joined
        )

    def sift(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The ``rows`` that may have a match, and those that surely have none. Each reads ``rows`` where they lie.

        A Bloom filter of the keys decides. It never outgrows the broadcast limit, but lets more rows through once
        the table has over a key for every four bytes of it. Rows with a null key never get through.
        """
        max_words = BROADCAST_BYTES.of(rows.sparkSession) // (2 * _WORD_BYTES)
        n_words = max(1, min(self.totals.n_rows // _KEYS_PER_WORD, max_words))
        keys = [
            F.col(key).try_cast(self._table.schema[key].dataType) for key in self._keys
        ]
        word, bits = _bloom_word_and_mask(keys, n_words)
        words = materialize(
            self._table.groupBy(word.alias("_word")).agg(F.bit_or(bits).alias("_bits"))
        )
        probed = rows.join(F.broadcast(words), word == F.col("_word"), "left")
        is_likely = F.col("_bits").bitwiseAND(bits).eqNullSafe(bits)
        return probed.filter(is_likely).drop(*words.columns), probed.filter(
            ~is_likely
        ).drop(*words.columns)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """The rows of one or more tables with the same columns."""
    return reduce(DataFrame.unionByName, tables)


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Shuffle join in which a key with several partitions' worth of rows is spread over that many."""
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    share = max(1.0, rows.count() / n_partitions)
    # Fewer than n_partitions keys can exceed an even share, which bounds the broadcast.
    hot = materialize(
        rows.groupBy(*keys)
        .agg(F.ceil(F.count("*") / share).alias("_salts"))
        .filter("_salts > 1")
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def salted(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(F.broadcast(hot), keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    left = salted(rows, F.pmod(F.xxhash64(*rows.columns), n_salts))
    right = salted(table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return left.join(right.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _bloom_word_and_mask(keys: list[Column], n_words: int) -> tuple[Column, Column]:
    """The word of a Bloom filter in which ``keys`` lie, null if one of them is, and the bits that they set there."""
    hashed = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    places = (
        F.shiftrightunsigned(hashed, 58 - 6 * at).bitwiseAND(63).cast("int")
        for at in range(_BITS_PER_KEY)
    )
    bits = reduce(
        lambda some, bit: some.bitwiseOR(bit),
        (F.call_function("shiftleft", one, at) for at in places),
    )
    are_known = reduce(lambda so_far, key: so_far & key.isNotNull(), keys, F.lit(True))
    return F.when(are_known, F.pmod(hashed, F.lit(n_words))), bits


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Roughly the memory that ``value`` takes in a row."""
    if isinstance(kind, (StringType, BinaryType)):
        content = F.octet_length(value)
    elif isinstance(kind, StructType):
        content = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        content = F.array_size(value) * _WORD_BYTES
    elif isinstance(kind, ArrayType):
        content = F.aggregate(
            value,
            F.lit(0),
            lambda total, item: total + _estimate_bytes(item, kind.elementType),
        )
    else:
        return F.lit(_WORD_BYTES)
    return F.coalesce(content, F.lit(0)) + 2 * _WORD_BYTES
