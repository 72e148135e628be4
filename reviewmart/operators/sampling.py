"""Deterministic, exact-size sampling without sorting entire groups."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from reviewmart.operators.checkpoints import checkpoint_with_stats
from reviewmart.operators.frames import aggregate, with_expressions
from reviewmart.operators.joins import lookup_join

log = logging.getLogger(__name__)

DEFAULT_SEED = 42

_BANDS_PER_DOUBLING = 16


def seeded_hash(id_columns: Sequence[str], seed: int) -> str:
    """Return SQL for a uniform 63-bit hash of the seed and the row's ``id_columns``.

    Unlike ``rand()``, the result is stable across repartitioning and task retries.
    """
    return f"shiftrightunsigned(xxhash64({seed:d}L, {', '.join(id_columns)}), 1)"


def sample_per_category(
    df: DataFrame,
    sample_size: int | None,
    id_columns: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Uniformly downsample larger categories to exactly ``sample_size`` rows; ``None`` or 0 keeps all rows.

    ``id_columns`` must uniquely identify rows within a category. The rows with the lowest hashes are
    selected. A histogram over logarithmic hash bands locates each category's cutoff, so only the
    sample plus about 4% is shuffled, and each ranking window covers a single band.
    """
    if not sample_size:
        return df
    if sample_size < 0:
        raise ValueError(f"A sample size cannot be negative: {sample_size}")
    hashed_df = with_expressions(df, _draw=seeded_hash(id_columns, seed))
    banded_df = with_expressions(
        hashed_df, _band=f"int(log2(_draw + 1D) * {_BANDS_PER_DOUBLING})"
    )
    band_keys = ["category", "_band"]
    # _room is a band's remaining quota: the sample size minus the rows in all lower bands.
    histogram_df = aggregate(banded_df, band_keys, n="count(*)").selectExpr(
        "category",
        "_band",
        f"{sample_size:d} + n - sum(n) OVER (PARTITION BY category ORDER BY _band) AS _room",
        "sum(n) OVER (PARTITION BY category) AS total",
    )
    capped_categories_sql = (
        f"collect_set(IF(total > {sample_size:d}, struct(category, total), NULL))"
    )
    bands = checkpoint_with_stats(
        histogram_df.filter("_room > 0"), capped=capped_categories_sql
    )
    if not bands.figures["capped"]:
        return df
    for category, total_count in bands.figures["capped"]:
        log.warning(
            "Sampled %s from %d rows down to %d", category, total_count, sample_size
        )

    candidates_df = lookup_join(
        banded_df, bands.select(*band_keys, "_room"), band_keys, "inner", null_safe=True
    )
    rank_sql = f"row_number() OVER (PARTITION BY category, _band ORDER BY _draw, {', '.join(id_columns)})"
    return (
        with_expressions(candidates_df, _place=rank_sql)
        .filter("_place <= _room")
        .select(*df.columns)
    )
