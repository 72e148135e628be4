"""Exact descriptive statistics of interaction tables. Each report scans its input once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reviewmart.functions.values import HAS_IDS, RATING, VALID_RATING, sparsity
from reviewmart.operators.frames import aggregate, with_expressions
from reviewmart.operators.ids import unpivot_ids
from reviewmart.schemas import USER_ITEM_KEY, ENTITY_ID_COLUMNS

# Distinct counts, when applied to the output of `_count_by_facets`.
_USER_COUNT_SQL = "count(user_id)"
_ITEM_COUNT_SQL = "count(parent_asin)"


def _count_by_facets(
    df: DataFrame, group_by: Sequence[str], facets: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Count rows as ``n`` for each facet value within the ``group_by`` groups, using a single shuffle.

    Each output row has at most one non-null facet column. Distinct counts, distributions and exact
    medians become simple aggregates over this output, regardless of group size or key skew.
    """
    grouped = df.groupingSets(
        [[*group_by, facet] for facet in facets], *group_by, *facets
    )
    return grouped.agg(
        expr("count(*) AS n"),
        *(expr(f"{sql} AS {name}") for name, sql in extra_aggs.items()),
    )


def _total_rows_sql(facets: Sequence[str]) -> str:
    return f"(coalesce(sum(n), 0) DIV {len(facets)})"


def _non_null_count_sql(facet: str) -> str:
    return f"sum(IF({facet} IS NULL, 0, n))"


def _mean(facet: str) -> str:
    return f"try_divide(sum({facet} * n), {_non_null_count_sql(facet)})"


def _stddev_sql(facet: str) -> str:
    """Return SQL for the sample standard deviation of an integer facet, using decimals to keep the sums exact."""
    count_sql = f"CAST({_non_null_count_sql(facet)} AS DECIMAL(19, 0))"
    value_sql = f"CAST({facet} AS DECIMAL(10, 0))"
    numerator_sql = f"{count_sql} * sum({value_sql} * {facet} * n) - sum({value_sql} * n) * sum({value_sql} * n)"
    return f"sqrt(try_divide(double({numerator_sql}), double({count_sql} * ({count_sql} - 1))))"


def _distribution_sql(facet: str) -> str:
    return f"sort_array(collect_list(IF({facet} IS NULL, NULL, struct({facet}, n))))"


def category_profile(reviews: DataFrame) -> DataFrame:
    """Profile each category: review, user and item counts, ratings, and raw text length (mean, exact median, stddev)."""
    facets = [*USER_ITEM_KEY, "rating", "length"]
    projected_df = reviews.selectExpr(
        "category", *USER_ITEM_KEY, f"{RATING} AS rating", "length(text) AS length"
    )
    return aggregate(
        _count_by_facets(projected_df, ["category"], facets),
        ["category"],
        num_reviews=_total_rows_sql(facets),
        num_unique_users=_USER_COUNT_SQL,
        num_unique_items=_ITEM_COUNT_SQL,
        rating_distribution=_distribution_sql("rating"),
        avg_rating=_mean("rating"),
        length_mean=_mean("length"),
        length_median="percentile(length, 0.5, n)",
        length_std=_stddev_sql("length"),
    )


def density(interactions: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute interaction totals and averages, distinct users and items, and sparsity, overall or per group."""
    totals_df = aggregate(
        _count_by_facets(interactions, group_by, USER_ITEM_KEY),
        group_by,
        total_interactions=_total_rows_sql(USER_ITEM_KEY),
        unique_users=_USER_COUNT_SQL,
        unique_items=_ITEM_COUNT_SQL,
    )
    return with_expressions(
        totals_df,
        sparsity=sparsity("total_interactions", "unique_users", "unique_items"),
        avg_user_interactions="try_divide(total_interactions, unique_users)",
        avg_item_interactions="try_divide(total_interactions, unique_items)",
    )


def preprocessed_summary(df: DataFrame) -> DataFrame:
    """Summarise a preprocessed table in one row: counts, sparsity, ratings, cleaned text length and date range."""
    facets = [*USER_ITEM_KEY, "rating"]
    return aggregate(
        _count_by_facets(
            df,
            [],
            facets,
            length="sum(text_length)",
            earliest="min(datetime)",
            latest="max(datetime)",
        ),
        [],
        total_interactions=_total_rows_sql(facets),
        unique_users=_USER_COUNT_SQL,
        unique_items=_ITEM_COUNT_SQL,
        sparsity=sparsity(_total_rows_sql(facets), _USER_COUNT_SQL, _ITEM_COUNT_SQL),
        rating_distribution=_distribution_sql("rating"),
        avg_rating=_mean("rating"),
        avg_text_length="sum(length) / sum(n)",
        first_datetime="min(earliest)",
        last_datetime="max(latest)",
    )


def training_summary(interactions: DataFrame) -> DataFrame:
    """Summarise harmonised interactions in one row: totals, categories, ratings and activity per user and item."""
    facets = [*USER_ITEM_KEY, "category", "rating"]
    activity_aggs = {
        f"{side}_{name}": f"{agg_function}(IF({key} IS NULL, NULL, n))"
        for side, key in ENTITY_ID_COLUMNS.items()
        for name, agg_function in {
            "avg": "avg",
            "min": "min",
            "max": "max",
            "std": "stddev_samp",
        }.items()
    }
    return aggregate(
        _count_by_facets(interactions, [], facets),
        [],
        total_interactions=_total_rows_sql(facets),
        unique_users=_USER_COUNT_SQL,
        unique_items=_ITEM_COUNT_SQL,
        interactions_per_category=_distribution_sql("category"),
        rating_distribution=_distribution_sql("rating"),
        avg_rating=_mean("rating"),
        sparsity=sparsity(_total_rows_sql(facets), _USER_COUNT_SQL, _ITEM_COUNT_SQL),
        **activity_aggs,
    )


def monthly_activity(calendar_features_df: DataFrame) -> DataFrame:
    """Compute review, user and item counts, mean valid rating and weekend share per category and month."""
    group_by = ["category", "year", "month"]
    facets = [*USER_ITEM_KEY, "rating"]
    cleaned_df = with_expressions(
        calendar_features_df, rating=f"IF({VALID_RATING}, rating, NULL)"
    )
    return aggregate(
        _count_by_facets(cleaned_df, group_by, facets, weekend="sum(is_weekend)"),
        group_by,
        num_reviews=_total_rows_sql(facets),
        unique_users=_USER_COUNT_SQL,
        unique_items=_ITEM_COUNT_SQL,
        avg_rating=_mean("rating"),
        weekend_share="sum(weekend) / sum(n)",
    )


def core_audit(interactions: DataFrame, minimum: int = 5) -> DataFrame:
    """Count the users and items per category with fewer than ``minimum`` distinct, validly rated user-item pairs."""
    is_valid_sql = f"{HAS_IDS} AND {VALID_RATING}"
    masked_df = interactions.selectExpr(
        "category",
        *(f"IF({is_valid_sql}, {key}, NULL) AS {key}" for key in USER_ITEM_KEY),
    )
    pairs_df = aggregate(masked_df, ["category", *USER_ITEM_KEY], copies="count(*)")
    counts_df = aggregate(
        _count_by_facets(pairs_df, ["category"], USER_ITEM_KEY, copies="sum(copies)"),
        ["category"],
        total_rows=f"sum(copies) DIV {len(USER_ITEM_KEY)}",
        usable_pairs=_non_null_count_sql("user_id"),
        **{
            f"{side}s_below": f"count_if({key} IS NOT NULL AND n < {minimum:d})"
            for side, key in ENTITY_ID_COLUMNS.items()
        },
    )
    return with_expressions(
        counts_df, is_core="usable_pairs > 0 AND users_below = 0 AND items_below = 0"
    )


def rating_shares(reviews: DataFrame) -> DataFrame:
    """Return each rating's ascending rank, row count and percentage of all rows.

    The unpartitioned windows process only the aggregated counts, one row for each of the few star ratings.
    """
    counts_df = aggregate(
        reviews.selectExpr(f"{RATING} AS rating"), ["rating"], n="count(*)"
    )
    position_sql = "int(count(rating) OVER (ORDER BY rating)) AS position"
    percent_sql = "100D * n / sum(n) OVER () AS percent"
    return counts_df.selectExpr("rating", position_sql, "n", percent_sql).filter(
        "rating IS NOT NULL"
    )


def category_ratings(reviews: DataFrame, panel_size: int = 6) -> DataFrame:
    """Count rows per category and rating, add category totals and flag the first ``panel_size`` categories by name.

    The windows process only the aggregated counts, a few rows per category.
    """
    counts_df = aggregate(
        reviews.selectExpr("category", f"{RATING} AS rating"),
        ["category", "rating"],
        n="count(*)",
    )
    enriched_df = with_expressions(
        counts_df,
        num_reviews="sum(n) OVER (PARTITION BY category)",
        in_panel=f"dense_rank() OVER (ORDER BY category) <= {panel_size:d}",
    )
    return enriched_df.filter("rating IS NOT NULL")


def activity_histogram(interactions: DataFrame) -> DataFrame:
    """Count ids per side and interaction count, with cumulative id and row totals at or above each count.

    n rows yield at most sqrt(2n) distinct counts, which bounds the window size for the running sums.
    """
    id_counts_df = aggregate(
        unpivot_ids(interactions), ["side", "id"], interactions="count(*)"
    )
    descending_window_sql = "OVER (PARTITION BY side ORDER BY interactions DESC)"
    return with_expressions(
        aggregate(id_counts_df, ["side", "interactions"], ids="count(*)"),
        ids_at_least=f"sum(ids) {descending_window_sql}",
        rows_at_least=f"sum(ids * interactions) {descending_window_sql}",
    )


def user_overlap(reviews: DataFrame) -> DataFrame:
    """For each overlapping category pair, count the users in each category, their intersection and their union.

    Users are pre-aggregated by their set of categories, so only the distinct sets are exploded into
    category pairs.
    """
    non_null_users_df = reviews.filter("user_id IS NOT NULL")
    user_categories_df = aggregate(
        non_null_users_df, ["user_id"], categories="sort_array(collect_set(category))"
    )
    category_sets_df = aggregate(user_categories_df, ["categories"], users="count(*)")
    exploded_df = with_expressions(
        category_sets_df,
        category_a="explode(categories)",
        category_b="explode(categories)",
    )
    overlap_matrix_df = aggregate(
        exploded_df, ["category_a", "category_b"], shared_users="sum(users)"
    )
    diagonal_sql = "max(IF(category_a = category_b, shared_users, NULL))"
    with_totals_df = with_expressions(
        overlap_matrix_df,
        **{
            f"users_{suffix}": f"{diagonal_sql} OVER (PARTITION BY category_{suffix})"
            for suffix in "ab"
        },
    )
    columns = ("category_a", "category_b", "users_a", "users_b", "shared_users")
    pairs_df = with_totals_df.filter("category_a < category_b").select(*columns)
    return with_expressions(pairs_df, combined_users="users_a + users_b - shared_users")
