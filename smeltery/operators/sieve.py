"""Bloom filtering to separate out rows that cannot match before a shuffle.

The other side's keys are aggregated into a Bloom filter: a table of 64-bit words, where each key
sets a few bits in one word. Its size is bounded, so it can be broadcast for any number of keys. A
saturated filter only passes more false positives to the caller's exact check.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from smeltery.operators.frames import aggregate_by_key
from smeltery.runtime.sizes import estimate_input_bytes

# Allocate one filter word per this many bytes of build-side files, which is a few rows.
_BYTES_PER_WORD = 512
_MAX_WORDS = 2**20
_BITS_PER_KEY = 3


def split_by_bloom_filter(
    df: DataFrame, on: Sequence[str], other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``on`` may match ``keys`` in ``other``, and rows that cannot.

    Matching is null-safe. Both inputs are scanned more than once, so they must be deterministic.
    """
    probe_df = df.selectExpr(*on)
    build_df = other.selectExpr(*keys)
    if [dtype for _, dtype in probe_df.dtypes] != [
        dtype for _, dtype in build_df.dtypes
    ]:
        # Equal values of different types may hash differently.
        return df, df.limit(0)
    words = min(
        2 ** (estimate_input_bytes(other) // _BYTES_PER_WORD).bit_length(), _MAX_WORDS
    )
    word_index, bitmask = _place(keys, words)
    hashed_df = other.selectExpr(f"{word_index} AS _word", f"{bitmask} AS _bits")
    bloom_df = broadcast(
        aggregate_by_key(hashed_df, ["_word"], _bits="coalesce(bit_or(_bits), 0L)")
    )
    word_index, bitmask = _place(on, words)
    might_contain = expr(f"{word_index} = _word AND ({bitmask} & ~_bits) = 0")
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def _place(keys: Sequence[str], words: int) -> tuple[str, str]:
    """Return SQL for a key's word index (from low hash bits) and bitmask (from high hash bits)."""
    key_hash = f"xxhash64({', '.join(keys)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({key_hash}, {58 - 6 * index}) & 63))"
        for index in range(_BITS_PER_KEY)
    )
    return f"({key_hash} & {words - 1})", f"({' | '.join(bit_exprs)})"
