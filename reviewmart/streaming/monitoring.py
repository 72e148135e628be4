"""Streaming jobs that incrementally maintain aggregates.

No job uses a watermark: late messages are always included, so results do not depend on
batch boundaries or arrival order. Each micro-batch upserts only the keys that changed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reviewmart.functions.times import SECONDS_PER_DAY, utc_date
from reviewmart.functions.values import (
    HAS_IDS,
    INVALID_RATING,
    RATING,
    VALID_RATING,
    is_blank,
)
from reviewmart.operators.checkpoints import Measured, checkpoint_with_stats
from reviewmart.operators.features import RATING_STATISTICS, with_datetime
from reviewmart.operators.frames import aggregate, with_expressions, top_per_group
from reviewmart.operators.joins import lookup_join
from reviewmart.operators.validation import with_issues
from reviewmart.schemas import USER_ITEM_KEY, to_ddl
from reviewmart.sources.batch_tables import AppendTable, KeyedTable
from reviewmart.sources.files import Location
from reviewmart.streaming.runner import (
    StreamJob,
    commit_once,
    deduplicate_stream,
    for_each_batch,
    build_table_sink_job,
)

_VALID_INTERACTION = f"{HAS_IDS} AND {VALID_RATING}"
_QUALIFIED_SCHEMA = (
    "user_id string, items_before bigint, items_now bigint, reached_at timestamp"
)


def first_interactions(feed: DataFrame, folder: Location) -> StreamJob:
    """Track the message with the lowest ``feed_id`` seen so far for each user-item pair."""
    value_exprs = {
        "received_at": "received_at",
        "rating": RATING,
        "timestamp": "timestamp",
    }
    agg_exprs = {name: f"min_by({sql}, feed_id)" for name, sql in value_exprs.items()}
    first_messages = aggregate(
        feed.filter(HAS_IDS), USER_ITEM_KEY, feed_id="min(feed_id)", **agg_exprs
    )
    return _build_upsert_job(first_messages, USER_ITEM_KEY, folder, "interactions")


def item_rating_statistics(reviews: DataFrame, folder: Location) -> StreamJob:
    """Maintain the count, mean, standard deviation and range of each item's valid ratings."""
    valid = reviews.filter(f"parent_asin IS NOT NULL AND {VALID_RATING}")
    statistics = aggregate(
        valid,
        ["parent_asin"],
        **{f"item_{name}": sql for name, sql in RATING_STATISTICS.items()},
    )
    return _build_upsert_job(statistics, ["parent_asin"], folder, "item_statistics")


def daily_activity(feed: DataFrame, folder: Location) -> StreamJob:
    """Maintain the message count, late count (over a day late) and mean rating per category and event date."""
    group_keys = ["category", "written_date"]
    messages = (
        with_datetime(feed)
        .filter("datetime IS NOT NULL")
        .selectExpr(
            "feed_id",
            "category",
            f"{utc_date('datetime')} AS written_date",
            f"unix_micros(received_at) - unix_micros(datetime) > {SECONDS_PER_DAY * 1_000_000} AS late",
            f"IF({VALID_RATING}, rating, NULL) AS rating",
        )
    )
    daily_stats = aggregate(
        deduplicate_stream(messages),
        group_keys,
        num_reviews="count(*)",
        late_reviews="count_if(late)",
        avg_rating="avg(rating)",
    )
    return _build_upsert_job(daily_stats, group_keys, folder, "days")


def validation_counts(feed: DataFrame, folder: Location) -> StreamJob:
    """Maintain data quality metrics for the messages per category and received date.

    Streaming does not support exact distinct counts, so each input row is exploded into a message row and
    a user-item pair row. Both are deduplicated in one step, and the duplicate count is messages minus pairs.
    """
    group_keys = ["category", "received_date"]
    exploded = feed.selectExpr(
        "*", "explode(array(true, false)) AS is_message"
    ).selectExpr(
        "category",
        f"{utc_date('received_at')} AS received_date",
        "IF(is_message, feed_id, NULL) AS feed_id",
        f"is_message AND {INVALID_RATING} AS invalid",
        f"is_message AND {is_blank('text')} AS empty",
        *(f"IF(is_message, NULL, {key}) AS {key}" for key in USER_ITEM_KEY),
    )
    counts = aggregate(
        deduplicate_stream(exploded),
        group_keys,
        total_rows="count(feed_id)",
        invalid_ratings="count_if(invalid)",
        empty_texts="count_if(empty)",
        duplicate_rows="count(feed_id) - count_if(feed_id IS NULL)",
    )
    quality_metrics = (
        with_issues(counts).drop("issues").withColumnRenamed("total_rows", "messages")
    )
    return _build_upsert_job(quality_metrics, group_keys, folder, "findings")


def users_reaching_threshold(
    feed: DataFrame, reviews: DataFrame, folder: Location, minimum: int = 5
) -> StreamJob:
    """Track the users who reach ``minimum`` distinct items through the feed, and when they reach it.

    ``reviews`` is read once, on the first start, keeping at most ``minimum`` items per user. Each
    micro-batch then recomputes only its affected users, so a late message can move ``reached_at`` earlier.
    It reads only the shards of the history and of previous messages that contain these users.
    """
    history = AppendTable(
        folder / "earlier_items",
        "user_id string, earlier array<string>",
        shard_by="user_id",
    )
    prior_items = top_per_group(
        reviews.filter(_VALID_INTERACTION).select(*USER_ITEM_KEY).distinct(),
        ["user_id"],
        "parent_asin",
        minimum,
    )
    history.commit(
        aggregate(prior_items, ["user_id"], earlier="collect_list(parent_asin)"),
        batch=0,
    )

    first_seen = aggregate(
        feed.filter(_VALID_INTERACTION), USER_ITEM_KEY, received_at="min(received_at)"
    )
    pairs = KeyedTable(
        folder / "feed_items",
        to_ddl(dict(first_seen.dtypes)),
        USER_ITEM_KEY,
        shard_by="user_id",
    )
    qualified = KeyedTable(folder / "qualified_users", _QUALIFIED_SCHEMA, ["user_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_once(pairs, batch_df, batch_id)
        affected_users = checkpoint_with_stats(
            pairs.read_batch(batch_id).select("user_id").distinct()
        )
        pruned_tables = (
            table.read(around=affected_users.frame) for table in (history, pairs)
        )
        qualified.commit(
            _find_newly_qualified_users(affected_users, *pruned_tables, minimum),
            batch_id,
        )

    return for_each_batch(first_seen, write_batch, folder, qualified.read)


def _find_newly_qualified_users(
    users: Measured, history: DataFrame, pairs: DataFrame, minimum: int
) -> DataFrame:
    """Return the ``users`` who are below ``minimum`` items in ``history`` but reach it once ``pairs`` is included."""
    user_history = users.frame.join(
        lookup_join(history, users, ["user_id"], "semi"), "user_id", "left"
    )
    candidates = checkpoint_with_stats(
        with_expressions(user_history, earlier="coalesce(earlier, array())").filter(
            f"size(earlier) < {minimum:d}"
        )
    )
    new_items = lookup_join(pairs, candidates, ["user_id"], "inner").filter(
        "NOT array_contains(earlier, parent_asin)"
    )
    return (
        top_per_group(new_items, ["user_id"], "received_at", minimum)
        .filter(f"size(earlier) + rank = {minimum:d}")
        .join(aggregate(new_items, ["user_id"], gained="count(*)"), "user_id")
        .selectExpr(
            "user_id",
            "bigint(size(earlier)) AS items_before",
            "size(earlier) + gained AS items_now",
            "received_at AS reached_at",
        )
    )


def _build_upsert_job(
    aggregated: DataFrame, keys: Sequence[str], folder: Location, name: str
) -> StreamJob:
    return build_table_sink_job(
        aggregated,
        KeyedTable(folder / name, to_ddl(dict(aggregated.dtypes)), keys),
        folder,
    )
