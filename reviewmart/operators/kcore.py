"""K-core pruning: iteratively drop users, then items, with too few interactions.

The first iteration uses regular aggregations and joins. It also converts the interactions into
the compact graph that :mod:`reviewmart.operators.cascade` uses for all later iterations.
"""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from reviewmart.config import PreprocessSettings
from reviewmart.functions.values import rating_between
from reviewmart.operators.cascade import PruningCascade
from reviewmart.operators.checkpoints import Measured, checkpoint_with_stats
from reviewmart.operators.frames import aggregate, with_expressions, create_report_df
from reviewmart.operators.ids import join_id_values, unpivot_ids, checkpoint_id_table
from reviewmart.operators.joins import HotKeys, fits_broadcast, lookup_join
from reviewmart.schemas import USER_ITEM_KEY, ENTITY_ID_COLUMNS

log = logging.getLogger(__name__)

_TRACE_SCHEMA = (
    "round_no int, dropped_by_user bigint, dropped_by_item bigint, "
    "rows_left bigint, users_left bigint, items_left bigint, converged boolean"
)


class _NodeTable:
    """The users or items in the first iteration, each with a ``node`` id and ``slack`` (degree minus the minimum)."""

    def __init__(
        self, side: str, edges: DataFrame, scope: Sequence[str], minimum: int
    ) -> None:
        self._side = side
        self.keys = [*scope, ENTITY_ID_COLUMNS[side]]
        self.hot = HotKeys(edges, self.keys)

        degrees_df = aggregate(edges, self.keys, degree="count(*)")
        slack_sql = f"IF({ENTITY_ID_COLUMNS[side]} IS NULL, -1, degree - {minimum})"
        self.table = checkpoint_with_stats(
            with_expressions(
                degrees_df, node="monotonically_increasing_id()", slack=slack_sql
            ).drop("degree"),
            {"kept": "slack >= 0"},
            kept_edges=f"coalesce(sum(IF(slack >= 0, slack + {minimum}, 0)), 0)",
        )
        self.kept = self.table.part("kept")
        self.kept_edges: int = self.table.figures["kept_edges"]

    def link(self, edges: DataFrame, nodes: Measured) -> DataFrame:
        """Inner join ``edges`` to ``nodes``, replacing this side's id with its node id and slack."""
        endpoints = nodes.select(
            "* EXCEPT (node, slack)",
            f"node AS {self._side}_node",
            f"slack AS {self._side}_slack",
        )
        return lookup_join(
            edges, endpoints, self.keys, "inner", hot=self.hot, null_safe=True
        ).drop(ENTITY_ID_COLUMNS[self._side])


class Core:
    """The result of k-core pruning ``edges`` until convergence or ``max_iterations``.

    ``min_degrees`` holds the minimum row counts per user and per item. Degrees are counted within
    each ``scope`` group. A null id never meets the minimum. Steps are numbered from 1; odd steps
    remove users and even steps remove items.
    """

    def __init__(
        self,
        edges: DataFrame,
        min_degrees: tuple[int, int],
        max_iterations: int | None,
        scope: Sequence[str] = (),
    ) -> None:
        if max_iterations is not None and max_iterations < 1:
            raise ValueError("Pruning needs at least one iteration")
        user_minimum, self._item_minimum = min_degrees
        edges = edges.select(*scope, *USER_ITEM_KEY)

        users = _NodeTable("user", edges, scope, user_minimum)
        remaining_edges_df = users.link(edges, users.kept)
        if not fits_broadcast(users.kept):
            # These rows are read twice, so checkpoint them to avoid repeating the shuffle join.
            remaining_edges_df = checkpoint_with_stats(
                remaining_edges_df, expected_rows=users.kept_edges
            ).frame
        items = _NodeTable("item", remaining_edges_df, scope, self._item_minimum)
        graph = checkpoint_with_stats(
            items.link(remaining_edges_df, items.table).drop(*scope),
            expected_rows=users.kept_edges,
        )

        self._nodes = {"user": users, "item": items}
        self._cascade = PruningCascade(
            graph, users.kept, None if max_iterations is None else max_iterations - 1
        )

    @classmethod
    def of(
        cls, edges: DataFrame, settings: PreprocessSettings, scope: Sequence[str] = ()
    ) -> "Core":
        """Build the core using the interaction thresholds and iteration limit in ``settings``."""
        min_degrees = (
            settings.min_interactions_per_user,
            settings.min_interactions_per_item,
        )
        return cls(edges, min_degrees, settings.max_iterations, scope)

    @property
    def rows_left(self) -> int:
        """The number of edges left after pruning, computed without rescanning them."""
        return self._nodes["item"].kept_edges - self._cascade.dropped_edges(
            self._item_minimum
        )

    def members(self, side: str) -> Measured:
        """Return the scope and id columns of the users or items left after pruning."""
        candidate_nodes = self._nodes[side].kept
        return replace(
            candidate_nodes,
            frame=self._cascade.survivors(side, candidate_nodes.frame).drop(
                "node", "slack"
            ),
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows whose user and item are both in the core."""
        users, items = self._nodes.values()
        user_filtered_df = lookup_join(
            df, self.members("user"), users.keys, "inner", hot=users.hot
        )
        return lookup_join(
            user_filtered_df, self.members("item"), items.keys, "semi", hot=items.hot
        )

    def with_drop_step(self, df: DataFrame) -> DataFrame:
        """Add ``step``, the pruning step that dropped each row (null if retained). For unscoped cores only."""
        step_dfs = self._cascade.removal_steps()
        for step, (side, key) in enumerate(ENTITY_ID_COLUMNS.items(), start=1):
            columns = (
                f"'{side}' AS side",
                "node",
                f"{key} AS id",
                f"IF(slack < 0, {step}, NULL) AS step",
            )
            step_dfs.append(self._nodes[side].table.frame.selectExpr(*columns))
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), step_dfs
        )
        removals_df = aggregate(
            combined_df, ["side", "node"], id="max(id)", step="min(step)"
        ).filter("step IS NOT NULL")

        joined_df = join_id_values(
            df, checkpoint_id_table(removals_df.drop("node")), {"step": "_{side}_step"}
        )
        earliest_step_sql = "least(IF(user_id IS NULL, 1, _user_step), IF(parent_asin IS NULL, 2, _item_step))"
        return with_expressions(joined_df, step=earliest_step_sql).drop(
            "_user_step", "_item_step"
        )


def filter_interactions(
    reviews: DataFrame,
    settings: PreprocessSettings = PreprocessSettings(),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Filter reviews to the configured rating range, then apply k-core pruning.

    With ``scope=["category"]``, each category is pruned independently within the same passes.
    """
    rating_filter = rating_between(settings.min_rating, settings.max_rating)
    core = Core.of(reviews.filter(rating_filter), settings, scope)
    total_count, in_range_count = reviews.selectExpr(
        "count(*)", f"count_if({rating_filter})"
    ).first()
    for stage, remaining_count in (
        ("the rating filter", in_range_count),
        ("pruning", core.rows_left),
    ):
        log.info(
            "After %s: %d of %d reviews (%.1f%%)",
            stage,
            remaining_count,
            total_count,
            100 * remaining_count / max(total_count, 1),
        )
    return core.keep(reviews.filter(rating_filter))


def pruning_trace(
    reviews: DataFrame, settings: PreprocessSettings = PreprocessSettings()
) -> DataFrame:
    """Report dropped and remaining counts per iteration of :func:`filter_interactions`, stopping at convergence."""
    edges = reviews.filter(
        rating_between(settings.min_rating, settings.max_rating)
    ).select(*USER_ITEM_KEY)
    never_dropped_step = 2 * settings.max_iterations + 1
    edge_steps = checkpoint_with_stats(
        Core.of(edges, settings)
        .with_drop_step(edges)
        .fillna({"step": never_dropped_step}),
        columnar=True,
    )

    # Count the rows, users and items dropped at each step. An id is dropped along with its last row.
    id_steps_df = aggregate(
        unpivot_ids(edge_steps.frame, "step"), ["side", "id"], step="max(step)"
    ).selectExpr("side AS kind", "step")
    drop_counts = {kind: Counter() for kind in ("row", *ENTITY_ID_COLUMNS)}
    for kind, step, n in (
        id_steps_df.union(edge_steps.frame.selectExpr("'row'", "step"))
        .groupBy("kind", "step")
        .count()
        .collect()
    ):
        drop_counts[kind][step] = n

    trace, converged = [], not edge_steps.rows
    while not converged and len(trace) < settings.max_iterations:
        item_step = 2 * (len(trace) + 1)
        dropped = (drop_counts["row"][item_step - 1], drop_counts["row"][item_step])
        remaining = [
            sum(n for step, n in counts_by_step.items() if step > item_step)
            for counts_by_step in drop_counts.values()
        ]
        converged = not any(dropped)
        trace.append((len(trace) + 1, *dropped, *remaining, converged))
    return create_report_df(reviews.sparkSession, trace, _TRACE_SCHEMA)
