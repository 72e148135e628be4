"""Row-level cleaning: deduplication, missing values, text length filtering and type coercion."""

import logging

from pyspark.sql import DataFrame

from reviewmart.functions.values import HAS_IDS, RATING, parse_double
from reviewmart.operators.checkpoints import checkpoint_with_stats
from reviewmart.operators.frames import aggregate, with_expressions
from reviewmart.operators.joins import lookup_join
from reviewmart.schemas import USER_ITEM_KEY

log = logging.getLogger(__name__)

HAS_REQUIRED_VALUES = f"{HAS_IDS} AND {RATING} IS NOT NULL"


def find_duplicate_pairs(reviews: DataFrame) -> DataFrame:
    """Return one row per user-item pair with more than one review. Null ids are treated as equal."""
    pairs = aggregate(
        reviews,
        USER_ITEM_KEY,
        first_review_id="min(review_id)",
        last_review_id="max(review_id)",
        extra_rows="count(*) - 1",
        distinct_ratings=f"count(DISTINCT {RATING})",
    )
    columns = (
        "first_review_id",
        *USER_ITEM_KEY,
        "last_review_id",
        "extra_rows",
        "distinct_ratings",
    )
    return pairs.filter("extra_rows > 0").select(*columns)


def basic_cleaning(reviews: DataFrame) -> DataFrame:
    """Keep the first review per user-item pair, drop rows missing an id or rating, and fill missing text.

    If a pair's first review has no rating, the whole pair is therefore dropped. Duplicates are detected
    from the key columns alone, so the text columns are not shuffled as long as there are few duplicates.
    """
    duplicates = checkpoint_with_stats(
        find_duplicate_pairs(reviews).select(
            *USER_ITEM_KEY, "first_review_id", "extra_rows"
        ),
        extra="sum(extra_rows)",
    )
    log.info("Removed %d duplicate interactions", duplicates.figures["extra"] or 0)
    joined = lookup_join(
        reviews.filter(HAS_REQUIRED_VALUES),
        duplicates.select(*USER_ITEM_KEY, "first_review_id"),
        USER_ITEM_KEY,
    )
    return fill_missing_text(
        joined.filter("review_id = coalesce(first_review_id, review_id)").drop(
            "first_review_id"
        )
    )


def fill_missing_text(reviews: DataFrame) -> DataFrame:
    """Default ``title`` and ``text`` to an empty string when the value is null or the column is missing."""
    existing_columns = reviews.columns
    return with_expressions(
        reviews,
        **{
            name: f"coalesce({name}, '')" if name in existing_columns else "''"
            for name in ("title", "text")
        },
    )


def filter_text_length(
    reviews: DataFrame, min_length: int = 10, max_length: int = 2000
) -> DataFrame:
    """Keep rows whose ``text_length`` is within the inclusive limits, and log the number dropped."""
    checkpointed = checkpoint_with_stats(
        reviews, {"kept": f"text_length BETWEEN {min_length:d} AND {max_length:d}"}
    )
    valid = checkpointed.part("kept")
    log.info(
        "Dropped %d of %d reviews for their text length",
        checkpointed.rows - valid.rows,
        checkpointed.rows,
    )
    return valid.frame


def coerce_numbers(frame: DataFrame, *columns: str) -> DataFrame:
    """Safely cast the columns to double. Non-numeric values, NaN and missing columns become null."""
    dtypes = dict(frame.dtypes)

    def build_cast_expression(name: str) -> str:
        if dtypes.get(name) == "string":
            return parse_double(name)
        return f"nanvl(double({name}), NULL)" if name in dtypes else "double(NULL)"

    return with_expressions(
        frame, **{name: build_cast_expression(name) for name in columns}
    )


def harmonise_schema(interactions: DataFrame) -> DataFrame:
    """Align the value columns and types of review rows and core rows so that they can be unioned."""
    existing_columns = interactions.columns
    verified = (
        "try_cast(verified_purchase AS BOOLEAN)"
        if "verified_purchase" in existing_columns
        else "NULL"
    )
    return with_expressions(
        coerce_numbers(interactions, "rating", "timestamp"),
        **{key: f"string({key})" for key in USER_ITEM_KEY},
        **{
            name: f"string({name})" if name in existing_columns else "''"
            for name in ("title", "text")
        },
        verified_purchase=f"coalesce({verified}, false)",
    )
