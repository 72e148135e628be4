"""Tables that are updated incrementally from batches of the review feed.

Each batch writes only its changes. Replaying a batch is idempotent, even after an interrupted run.
"""

import logging

from pyspark.sql import DataFrame

from reviewmart.functions.values import HAS_IDS, RATING, round_statistic
from reviewmart.operators.checkpoints import checkpoint_with_stats
from reviewmart.operators.frames import aggregate, first_per_group
from reviewmart.operators.joins import lookup_join, filter_new_keys
from reviewmart.schemas import USER_ITEM_KEY
from reviewmart.sources.batch_tables import AppendTable, KeyedTable
from reviewmart.sources.files import Location

log = logging.getLogger(__name__)


class InteractionStore:
    """The first review per user-item pair, initialised from existing reviews and appended to from the feed."""

    def __init__(self, output: Location) -> None:
        self._table = AppendTable(
            output / "interactions",
            "user_id string, parent_asin string, origin string, category string, "
            "rating double, title string, text string, timestamp bigint",
        )

    def create(self, reviews: DataFrame) -> None:
        """Write the first review of each pair, unless the table is already initialised."""
        self._table.commit(self._first_rows(reviews, "review_id", "reviews"), batch=0)

    def merge(self, feed: DataFrame) -> int:
        """Append the first message of each new pair and return the number of rows inserted."""
        self._table.require_started()
        new_pairs = checkpoint_with_stats(
            filter_new_keys(
                checkpoint_with_stats(self._first_rows(feed, "feed_id", "feed")),
                self.read(),
                USER_ITEM_KEY,
            )
        )
        if new_pairs.rows:
            self._table.commit(new_pairs.frame)
        log.info("Merged %d new interactions", new_pairs.rows)
        return new_pairs.rows

    def read(self) -> DataFrame:
        """Return one row per pair, with its source ('reviews' or 'feed') in ``origin``."""
        return self._table.read()

    @staticmethod
    def _first_rows(df: DataFrame, order_by: str, origin: str) -> DataFrame:
        deduplicated_df = first_per_group(df.filter(HAS_IDS), USER_ITEM_KEY, order_by)
        return deduplicated_df.selectExpr(
            *USER_ITEM_KEY,
            f"'{origin}' AS origin",
            "category",
            f"{RATING} AS rating",
            "title",
            "text",
            "timestamp",
        )


class UserStatisticsStore:
    """Per-user rating statistics, stored as unrounded moments so they can be updated incrementally.

    New messages are committed to a write-ahead log first, then merged into the statistics under the same
    batch number. If a run is interrupted between the two writes, the next run completes it.
    """

    def __init__(self, output: Location) -> None:
        self._ledger = AppendTable(
            output / "counted_messages", "feed_id bigint, user_id string, rating double"
        )
        self._moments = KeyedTable(
            output / "user_statistics",
            "user_id string, change string, n bigint, total double, scatter double, low double, high double",
            ["user_id"],
        )

    def create(self, reviews: DataFrame) -> None:
        """Write the statistics of ``reviews``, unless the table is already initialised."""
        self._moments.commit(_moments(reviews, "unchanged"), batch=0)

    def apply(self, feed: DataFrame) -> int:
        """Merge unprocessed messages into the statistics and return how many there were."""
        self._moments.require_started()
        self._catch_up()
        messages = checkpoint_with_stats(
            feed.filter("user_id IS NOT NULL")
            .select("feed_id", "user_id", "rating")
            .distinct()
        )
        new_messages = checkpoint_with_stats(
            filter_new_keys(messages, self._ledger.read(), ["feed_id"])
        )
        if new_messages.rows:
            self._ledger.commit(new_messages.frame, self._moments.next_batch())
            self._catch_up()
        log.info("Counted %d new messages", new_messages.rows)
        return new_messages.rows

    def read(self) -> DataFrame:
        """Return each user's statistics and the feed's change type: 'inserted', 'updated' or 'unchanged'."""
        stat_exprs = {
            "mean": "try_divide(total, n)",
            "std": "IF(n > 1, sqrt(try_divide(scatter, n - 1)), NULL)",
            "min": "low",
            "max": "high",
        }
        columns = (
            f"{round_statistic(sql)} AS user_rating_{name}"
            for name, sql in stat_exprs.items()
        )
        return self._moments.read().selectExpr(
            "user_id", "change", "n AS user_rating_count", *columns
        )

    def _catch_up(self) -> None:
        """Apply the pending write-ahead log batch, if any, by upserting the affected users' statistics."""
        batch_id = self._moments.next_batch()
        if batch_id not in self._ledger.batches():
            return
        batch_moments = checkpoint_with_stats(
            _moments(self._ledger.read_batch(batch_id), "inserted")
        )
        existing_moments = lookup_join(
            self._moments.read(), batch_moments.select("user_id"), ["user_id"], "semi"
        )
        self._moments.commit(
            _merged(existing_moments.unionByName(batch_moments.frame)), batch_id
        )


def _moments(ratings: DataFrame, change_type: str) -> DataFrame:
    """Compute each user's rating count, sum, sum of squared deviations (``scatter``), min and max."""
    return aggregate(
        ratings.filter("user_id IS NOT NULL").selectExpr(
            "user_id", f"{RATING} AS rating"
        ),
        ["user_id"],
        change=f"'{change_type}'",
        n="count(rating)",
        total="sum(rating)",
        scatter="var_pop(rating) * count(rating)",
        low="min(rating)",
        high="max(rating)",
    )


def _merged(moments: DataFrame) -> DataFrame:
    """Merge at most two rows of moments per user, correcting ``scatter`` for the difference in their means."""
    mean_delta = "coalesce(max(try_divide(total, n)) - min(try_divide(total, n)), 0)"
    return aggregate(
        moments,
        ["user_id"],
        change="IF(bool_and(change = 'inserted'), 'inserted', 'updated')",
        n="sum(n)",
        total="sum(total)",
        scatter=f"sum(scatter) + try_divide(pow({mean_delta}, 2) * min(n) * max(n), sum(n))",
        low="min(low)",
        high="max(high)",
    )
