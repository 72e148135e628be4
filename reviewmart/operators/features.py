"""Temporal and text features for reviews, plus per-user and per-item statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reviewmart.functions.times import (
    SECONDS_PER_DAY,
    epoch_to_timestamp,
    utc_date,
    utc_hour,
)
from reviewmart.functions.values import RATING, round_statistic
from reviewmart.operators.frames import aggregate, with_expressions, require_columns
from reviewmart.operators.ids import join_id_values, unpivot_ids, checkpoint_id_table
from reviewmart.schemas import ENTITY_ID_COLUMNS

EARLIEST_MICROS = "coalesce(unix_micros(min(datetime)), 0)"

RATING_STATISTICS = {
    "rating_count": f"count({RATING})",
    "rating_mean": round_statistic(f"avg({RATING})"),
    "rating_std": round_statistic(f"stddev_samp({RATING})"),
    "rating_min": round_statistic(f"min({RATING})"),
    "rating_max": round_statistic(f"max({RATING})"),
}

ID_STATISTICS = {
    **RATING_STATISTICS,
    "text_length_mean": round_statistic("avg(text_length)"),
    "text_length_std": round_statistic("stddev_samp(text_length)"),
    "word_count_mean": round_statistic("avg(word_count)"),
    "word_count_std": round_statistic("stddev_samp(word_count)"),
}


def with_datetime(reviews: DataFrame, time_unit: str = "s") -> DataFrame:
    """Add ``datetime`` from the epoch ``timestamp``. Missing or out-of-range timestamps yield null."""
    return with_expressions(
        reviews, datetime=epoch_to_timestamp("timestamp", time_unit)
    )


def with_calendar(dated_reviews: DataFrame) -> DataFrame:
    """Add the UTC year, month, day of week (Monday = 0), hour and weekend flag derived from ``datetime``."""
    date = utc_date("datetime")
    return with_expressions(
        dated_reviews,
        year=f"year({date})",
        month=f"month({date})",
        day_of_week=f"weekday({date})",
        hour=utc_hour("datetime"),
        is_weekend=f"IF(weekday({date}) >= 5, 1, 0)",
    )


def with_temporal_features(
    reviews: DataFrame, time_unit: str = "s", start_micros: int | None = None
) -> DataFrame:
    """Add ``datetime``, its calendar features, and the number of full 24-hour periods since ``start_micros``.

    The start defaults to the earliest review. Input without a ``timestamp`` column is returned unchanged.
    """
    if "timestamp" not in reviews.columns:
        return reviews
    dated_reviews = with_datetime(reviews, time_unit)
    if start_micros is None:
        [start_micros] = dated_reviews.selectExpr(EARLIEST_MICROS).first()
    elapsed_days = (
        f"(unix_micros(datetime) - ({start_micros}L)) DIV {SECONDS_PER_DAY * 1_000_000}"
    )
    return with_expressions(with_calendar(dated_reviews), days_since_start=elapsed_days)


def with_text_features(reviews: DataFrame) -> DataFrame:
    """Add features for whichever of the ``text_clean`` and ``title_clean`` columns are present.

    Lengths and word counts use the cleaned text. Punctuation and uppercase letters are counted in the
    raw ``text``, because cleaning does not preserve them.
    """
    features = {}
    if "text_clean" in reviews.columns:
        features |= {
            "text_length": "length(text_clean)",
            "word_count": _word_count("text_clean"),
            "exclamation_count": _count_occurrences("text", "!"),
            "question_count": _count_occurrences("text", "?"),
            "caps_ratio": "coalesce(try_divide(octet_length(regexp_replace(text, '[^A-Z]++', '')), length(text)), 0D)",
        }
    if "title_clean" in reviews.columns:
        features |= {
            "title_length": "length(title_clean)",
            "title_word_count": _word_count("title_clean"),
        }
    return with_expressions(reviews, **features)


def compute_id_statistics(reviews: DataFrame, side: str) -> DataFrame:
    """Compute rating and text statistics for each non-null id of ``side`` ("user" or "item")."""
    key = ENTITY_ID_COLUMNS[side]
    require_columns(reviews, [key, "rating", "text_length", "word_count"])
    statistics = {f"{side}_{name}": sql for name, sql in ID_STATISTICS.items()}
    return aggregate(reviews.filter(f"{key} IS NOT NULL"), [key], **statistics)


def with_id_statistics(
    reviews: DataFrame,
    statistics: Sequence[str] = tuple(ID_STATISTICS),
    fitted_on: DataFrame | None = None,
) -> DataFrame:
    """Add ``user_<statistic>`` and ``item_<statistic>``, computed over ``fitted_on`` (default: all rows)."""
    input_columns = list(dict.fromkeys(name.rpartition("_")[0] for name in statistics))
    require_columns(fitted_on or reviews, input_columns)
    aggregations = {name: ID_STATISTICS[name] for name in statistics}
    id_stats = checkpoint_id_table(
        aggregate(
            unpivot_ids(fitted_on or reviews, *input_columns),
            ["side", "id"],
            **aggregations,
        )
    )
    return join_id_values(
        reviews, id_stats, {name: f"{{side}}_{name}" for name in statistics}
    )


def with_train_only_statistics(split_reviews: DataFrame) -> DataFrame:
    """Add rating counts and means computed on the 'train' split only, to prevent leakage of held-out ratings."""
    train = split_reviews.filter("split = 'train'")
    enriched = with_id_statistics(
        split_reviews, ["rating_count", "rating_mean"], fitted_on=train
    )
    return enriched.fillna(0, [f"{side}_rating_count" for side in ENTITY_ID_COLUMNS])


def _count_occurrences(column: str, character: str) -> str:
    return f"coalesce(octet_length({column}) - octet_length(replace({column}, '{character}')), 0)"


def _word_count(clean_column: str) -> str:
    return f"IF({clean_column} = '', 0, {_count_occurrences(clean_column, ' ')} + 1)"
