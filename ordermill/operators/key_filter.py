"""A Bloom filter for selecting rows by key without shuffling the table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, lit, pmod, xxhash64

from ordermill.sources.workspace import spill_to_parquet

# Maximum filter size in 64-bit words, which keeps it broadcastable for any number of keys.
WORDS = 2**19

_BIT_SHIFTS = (46, 52, 58)


def _key_hash(key: str) -> Column:
    return xxhash64(key).alias("_hash")


def _with_bit_position(hashed_df: DataFrame) -> DataFrame:
    """Add each key's word index (from the low hash bits) and bit mask (from the high hash bits)."""
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    return hashed_df.withColumns(
        {"_word": pmod("_hash", lit(WORDS)), "_bits": expr(mask_sql)}
    )


class KeyFilter:
    """A Bloom filter over the values of the column ``key``, including null.

    The false positive rate grows with the number of keys, so an exact step must follow.
    """

    def __init__(self, hashes: DataFrame, key: str):
        self.key = key
        self._words = spill_to_parquet(
            _with_bit_position(hashes)
            .groupBy("_word")
            .agg(bit_or("_bits").alias("_set"))
        )

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeyFilter":
        return cls(df.select(_key_hash(key)), key)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: str, with_null: bool = False
    ) -> "KeyFilter":
        """Build a filter of the duplicate keys, shuffling only their hashes.

        ``with_null`` includes a null key even if it occurs only once.
        """
        predicate = "count > 1 OR _hash = xxhash64(NULL)" if with_null else "count > 1"
        return cls(df.groupBy(_key_hash(key)).count().filter(predicate), key)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and non-matches. Rows with the same key stay together."""
        hashed_df = _with_bit_position(df.select("*", _key_hash(self.key)))
        probed_df = hashed_df.join(broadcast(self._words), "_word", "left")
        might_match = expr("(_set & _bits) <=> _bits")
        return probed_df.filter(might_match).select(df.columns), probed_df.filter(
            ~might_match
        ).select(df.columns)
