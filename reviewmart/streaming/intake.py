"""Streaming ingestion jobs that land raw lines, clean reviews and encode the feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from reviewmart.config import PreprocessSettings
from reviewmart.functions.values import HAS_IDS, rating_between
from reviewmart.operators.checkpoints import Measured, checkpoint_with_stats
from reviewmart.operators.features import (
    with_calendar,
    with_datetime,
    with_text_features,
)
from reviewmart.operators.frames import with_expressions
from reviewmart.operators.ids import join_id_values, unpivot_ids, checkpoint_id_table
from reviewmart.operators.joins import fits_broadcast, lookup_join
from reviewmart.operators.text import clean_text
from reviewmart.schemas import USER_ITEM_KEY, REVIEW_FIELDS, to_ddl
from reviewmart.session import create_scratch_folder
from reviewmart.sources.batch_tables import AppendTable
from reviewmart.sources.export import with_category
from reviewmart.sources.files import Location
from reviewmart.sources.json_lines import parse_lines
from reviewmart.streaming.runner import StreamJob, deduplicate_stream, for_each_batch

_ROW_FEATURES = (
    "text_clean",
    "text_length",
    "word_count",
    "caps_ratio",
    "datetime",
    "is_weekend",
)

_ENCODING_STATUS = f"""CASE
    WHEN NOT ({HAS_IDS}) THEN 'missing_id'
    WHEN user_idx IS NULL AND item_idx IS NULL THEN 'new_both'
    WHEN user_idx IS NULL THEN 'new_user'
    WHEN item_idx IS NULL THEN 'new_item'
    ELSE 'known'
END"""


def land_review_lines(lines: DataFrame, folder: Location) -> StreamJob:
    """Append valid review lines to ``reviews``, partitioned by category, and malformed ones to ``quarantine``."""
    landed = AppendTable(
        folder / "reviews",
        f"line_id bigint, category string, {to_ddl(REVIEW_FIELDS)}",
        ["category"],
    )
    quarantine = AppendTable(
        folder / "quarantine",
        "line_id bigint, category string, problem string, line string",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(
            with_category(batch_df, "reviews").filter("category <> ''"), REVIEW_FIELDS
        )
        validated = with_expressions(
            parsed, line="IF(problem IS NULL, NULL, line)"
        ).persist()
        try:
            valid = validated.filter("problem IS NULL")
            malformed = validated.filter("problem IS NOT NULL")
            landed.commit(valid.select("line_id", "category", *REVIEW_FIELDS), batch_id)
            quarantine.commit(
                malformed.select("line_id", "category", "problem", "line"), batch_id
            )
        finally:
            validated.unpersist()

    def read_result() -> DataFrame:
        valid = with_expressions(landed.read(), status="'landed'")
        malformed = with_expressions(quarantine.read(), status="'quarantined'")
        combined = valid.unionByName(malformed, allowMissingColumns=True)
        return combined.select("line_id", "category", "status", *REVIEW_FIELDS)

    return for_each_batch(lines, write_batch, folder, read_result)


def clean_reviews(
    reviews: DataFrame,
    folder: Location,
    settings: PreprocessSettings = PreprocessSettings(),
) -> StreamJob:
    """Append the reviews that pass the row-level filters, with their row-level features, to ``reviews``."""
    valid = reviews.filter(
        f"{HAS_IDS} AND {rating_between(settings.min_rating, settings.max_rating)}"
    )
    enriched = with_calendar(
        with_datetime(with_text_features(clean_text(valid, "text")), settings.time_unit)
    )
    length_filter = f"text_length BETWEEN {settings.min_text_length:d} AND {settings.max_text_length:d}"
    cleaned = enriched.filter(length_filter).select(
        "review_id", *USER_ITEM_KEY, "rating", *_ROW_FEATURES
    )
    table = folder / "reviews"
    writer = cleaned.writeStream.format("parquet").option("path", str(table))
    return StreamJob(writer, folder, lambda: table.read(cleaned.schema))


def encode_feed(feed: DataFrame, mappings: Measured, folder: Location) -> StreamJob:
    """Append deduplicated messages to ``encoded``, with user and item indexes and a status that flags unmapped IDs."""
    encoded = AppendTable(
        folder / "encoded",
        "feed_id bigint, user_idx bigint, item_idx bigint, status string",
    )
    lookup_mappings = _build_mapping_lookup(mappings)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        messages = checkpoint_with_stats(batch_df).frame
        indexed = join_id_values(
            messages, lookup_mappings(messages), {"idx": "{side}_idx"}
        )
        encoded.commit(
            indexed.selectExpr(
                "feed_id", "user_idx", "item_idx", f"{_ENCODING_STATUS} AS status"
            ),
            batch_id,
        )

    return for_each_batch(
        deduplicate_stream(feed.select("feed_id", *USER_ITEM_KEY)),
        write_batch,
        folder,
        encoded.read,
    )


def _build_mapping_lookup(mappings: Measured) -> Callable[[DataFrame], Measured]:
    """Return a function that looks up the ID mappings for a micro-batch.

    Mappings too large to broadcast are sharded once, and each micro-batch reads only the shards for its IDs.
    """
    if fits_broadcast(mappings):
        return lambda messages: mappings
    spark = mappings.frame.sparkSession
    sharded = AppendTable(
        Location(spark, create_scratch_folder(spark)),
        to_ddl(dict(mappings.frame.dtypes)),
        shard_by="id",
    )
    sharded.commit(mappings.frame)

    def lookup_mappings(messages: DataFrame) -> Measured:
        lookup_keys = checkpoint_with_stats(unpivot_ids(messages).distinct())
        return checkpoint_id_table(
            lookup_join(
                sharded.read(around=lookup_keys.frame),
                lookup_keys,
                ["side", "id"],
                "semi",
            )
        )

    return lookup_mappings
