"""Join texts to a lookup table that matches only a small fraction of them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from reviewmart.operators.checkpoints import Measured
from reviewmart.operators.frames import aggregate, with_expressions
from reviewmart.operators.joins import HotKeys, fits_broadcast, lookup_join

_KEYS_PER_FILTER_WORD = 4
_MOST_FILTER_WORDS = 1 << 20


def sparse_lookup(
    df: DataFrame,
    lookup_table: Measured,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Return the same result as :func:`lookup_join`, prefiltering rows with a Bloom filter if a shuffle is needed.

    The filter is a size-capped table of 64-bit words. Keys beyond its capacity only raise the false positive rate.
    """
    if fits_broadcast(lookup_table):
        return lookup_join(df, lookup_table, on, how, null_safe=null_safe)
    # Cast join keys to the lookup table's types, since equal numbers of different widths hash differently.
    join_key_sql = ", ".join(
        f"try_cast({name} AS {lookup_table.frame.schema[name].dataType.simpleString()})"
        for name in on
    )
    num_words = min(lookup_table.rows // _KEYS_PER_FILTER_WORD + 1, _MOST_FILTER_WORDS)
    word_index_sql = f"pmod(xxhash64({join_key_sql}), {num_words})"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, hash({join_key_sql}, {salt}) & 63)" for salt in range(3)
    )
    bloom_filter = broadcast(
        aggregate(
            with_expressions(lookup_table.frame, _word=word_index_sql),
            ["_word"],
            _bits=f"bit_or({bitmask_sql})",
        )
    )
    might_contain = expr(f"{word_index_sql} = _word AND ({bitmask_sql}) & ~_bits = 0")

    joined = lookup_join(
        df.join(bloom_filter, might_contain, "semi"),
        lookup_table,
        on,
        how,
        hot=HotKeys(df, on),
        null_safe=null_safe,
    )
    if how in ("semi", "inner"):
        return joined
    return joined.unionByName(
        df.join(bloom_filter, might_contain, "anti"), allowMissingColumns=True
    )
