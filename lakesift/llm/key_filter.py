"""A Bloom filter built from DataFrame operations, for filtering rows by key without shuffling their text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lakesift.functions.sql import aliased_columns
from lakesift.storage.workspace import materialize

# Bounds the broadcast size: the filter has at most this many rows of two longs, regardless of the key count.
FILTER_WORDS = 1 << 21


class KeyBloomFilter:
    """Bloom filter over a DataFrame's keys. False positives are possible, so follow it with an exact check.

    The false positive rate stays below 1% up to about four keys per word. With many more keys, more rows reach the
    exact check, but results are unaffected.
    """

    def __init__(self, keys_df: DataFrame, words: int = FILTER_WORDS):
        key_hash = f"xxhash64({', '.join(keys_df.columns)})"
        self._word = f"pmod(shiftright({key_hash}, 18), {words})"
        self._mask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        by_word = keys_df.groupBy(*aliased_columns(filter_word=self._word))
        self._words = materialize(
            by_word.agg(*aliased_columns(filter_bits=f"bit_or({self._mask})"))
        )

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column that is false only if the row's key is definitely not in the filter.

        The key columns must have the same names and types as those the filter was built from.
        """
        probed_df = df.join(
            broadcast(self._words), expr(f"{self._word} = filter_word"), "left"
        )
        might_contain = expr(f"(~coalesce(filter_bits, 0L) & ({self._mask})) = 0")
        return probed_df.withColumn(flag_col, might_contain).drop(
            "filter_word", "filter_bits"
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.mark(df, "may_be_held").where("may_be_held").drop("may_be_held")
