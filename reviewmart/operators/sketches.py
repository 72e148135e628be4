"""Approximate statistics from fixed-size sketches, for profiling a corpus without shuffling its ids."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from reviewmart.functions.times import is_valid_epoch
from reviewmart.operators.checkpoints import checkpoint_with_stats
from reviewmart.operators.frames import aggregate, create_report_df
from reviewmart.operators.ids import unpivot_ids
from reviewmart.operators.joins import lookup_join
from reviewmart.schemas import USER_ITEM_KEY, ENTITY_ID_COLUMNS

# A single task merges each group's sketches, so cap their count regardless of the number of input splits.
_MAX_SKETCHES = 8_192
# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# Quantile sketches have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 4_000

_CUTOFF_SCHEMA = "boundary string, dated_rows bigint, cutoff bigint, rows_up_to bigint"


def estimate_distinct_counts(reviews: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct users and items, per category and overall (null category)."""
    # Hash ids first because the sketch would skip the empty string, which is a valid id.
    sketch_aggs = {
        f"{side}s": f"hll_sketch_agg(nvl2({key}, xxhash64({key}), NULL), {_REGISTER_BITS})"
        for side, key in ENTITY_ID_COLUMNS.items()
    }
    sketches_df = checkpoint_with_stats(
        aggregate(
            reviews.coalesce(_MAX_SKETCHES), ["category"], n="count(*)", **sketch_aggs
        )
    ).frame
    summary_aggs = {
        "total_rows": "coalesce(sum(n), 0)",
        **{
            f"approx_{name}": f"hll_sketch_estimate(hll_union_agg({name}))"
            for name in sketch_aggs
        },
    }
    per_category_df = aggregate(sketches_df, ["category"], **summary_aggs)
    overall_df = aggregate(sketches_df, [], **summary_aggs)
    return per_category_df.unionByName(overall_df, allowMissingColumns=True)


def estimate_text_length_quantiles(
    reviews: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of raw text length per category. Each estimate is an observed length."""
    quantiles_df = aggregate(
        reviews.filter("text IS NOT NULL").coalesce(_MAX_SKETCHES),
        ["category"],
        texts="count(*)",
        lengths=_approx_quantiles_sql(
            "length(text)", [percentile / 100 for percentile in percentiles]
        ),
    )
    percentile_map_sql = (
        f"map_from_arrays(array({', '.join(map(str, percentiles))}), lengths)"
    )
    exploded_df = quantiles_df.selectExpr(
        "category",
        "texts",
        f"explode({percentile_map_sql}) AS (percentile, approx_length)",
    )
    return exploded_df.select("category", "percentile", "texts", "approx_length")


def estimate_temporal_cutoffs(
    reviews: DataFrame, boundaries: Mapping[str, float]
) -> DataFrame:
    """Estimate each named quantile of the valid timestamps, with the exact row count at or before it."""
    valid_df = reviews.filter(is_valid_epoch("timestamp")).coalesce(_MAX_SKETCHES)
    total_count, cutoffs = valid_df.selectExpr(
        "count(*)", _approx_quantiles_sql("timestamp", list(boundaries.values()))
    ).first()
    rows = []
    if total_count:
        counts = valid_df.selectExpr(
            *(f"count_if(timestamp <= {cutoff})" for cutoff in cutoffs)
        ).first()
        rows = [
            (name, total_count, cutoff, count)
            for name, cutoff, count in zip(boundaries, cutoffs, counts)
        ]
    return create_report_df(reviews.sparkSession, rows, _CUTOFF_SCHEMA)


def find_frequent_ids(reviews: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find the users and items whose fraction of all rows is at least ``min_support``.

    A frequent-items sketch returns at most ``2 / min_support`` candidates per side, with no false
    negatives. A second scan counts only those candidates.
    """
    sketch_df = reviews.coalesce(_MAX_SKETCHES).freqItems(
        list(USER_ITEM_KEY), min_support / 2
    )
    map_entries_sql = ", ".join(
        f"'{side}', {key}_freqItems" for side, key in ENTITY_ID_COLUMNS.items()
    )
    candidates_df = sketch_df.selectExpr(
        f"explode(map({map_entries_sql})) AS (side, ids)"
    ).selectExpr("side", "explode(ids) AS id")
    matched_df = lookup_join(
        unpivot_ids(reviews),
        checkpoint_with_stats(candidates_df),
        ["side", "id"],
        "semi",
    )
    counts_df = aggregate(matched_df, ["side", "id"], approx_count="count(*)")
    return counts_df.filter(f"approx_count >= {min_support} * {reviews.count()}")


def _approx_quantiles_sql(value_sql: str, probabilities: Sequence[float]) -> str:
    return f"percentile_approx({value_sql}, array({', '.join(f'{p}D' for p in probabilities)}), {_QUANTILE_ACCURACY})"
