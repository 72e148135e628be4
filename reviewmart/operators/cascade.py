"""K-core pruning after the first iteration, without recomputing degrees or rewriting the graph.

The graph has four integers per interaction: ``user_node``, ``item_node``, and the ``user_slack`` and
``item_slack`` of those endpoints. A node's slack is its degree minus the minimum degree; negative
slack marks an item removed in the first iteration. Each step aggregates only the edges of the nodes
removed so far, then removes the neighbours whose lost edge count exceeds their slack.
"""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame

from reviewmart.operators.checkpoints import Measured, checkpoint_with_stats
from reviewmart.operators.frames import aggregate, with_expressions
from reviewmart.operators.joins import HotKeys, fits_broadcast, lookup_join
from reviewmart.schemas import ENTITY_ID_COLUMNS

_EDGES_PER_TASK = 100_000

_SLACK_EXCEEDED = "lost > slack"
_MAX_SLACK = f"coalesce(max(IF({_SLACK_EXCEEDED}, slack, NULL)), 0)"


@dataclass(frozen=True)
class _RemovedNodes:
    """All nodes the cascade has removed from one side, with their maximum slack if it was computed."""

    nodes: Measured
    max_slack: int | None = None


class PruningCascade:
    """Runs the second and later pruning iterations on construction, up to ``iterations`` of them.

    ``users`` is the table of all user nodes. Its size is an upper bound for any set of removed users.
    """

    def __init__(
        self, graph: Measured, users: Measured, iterations: int | None
    ) -> None:
        self._graph = graph.frame.coalesce(graph.rows // _EDGES_PER_TASK + 1)
        self._users = users
        self._hot = {
            side: HotKeys(self._graph, [f"{side}_node"]) for side in ENTITY_ID_COLUMNS
        }
        self._removed: dict[str, _RemovedNodes] = {}
        self._item_losses: list[Measured] = []

        removed_item_count = 0
        while iterations is None or len(self._item_losses) < iterations:
            self._removed["user"] = self._user_step()
            self._removed["item"] = self._item_step()
            # Converged: if no more items were removed, no more users can be.
            if self._removed["item"].nodes.rows == removed_item_count:
                break
            removed_item_count = self._removed["item"].nodes.rows

    def survivors(self, side: str, nodes: DataFrame) -> DataFrame:
        """Return the rows of ``nodes`` whose ``node`` the cascade has not removed from ``side``."""
        if side not in self._removed:
            return nodes
        removed = self._removed[side]
        # Without max_slack the set is still a lazy plan, which would rescan the graph on every use of the result.
        checkpointed = (
            checkpoint_with_stats(removed.nodes.frame)
            if removed.max_slack is None
            else removed.nodes
        )
        return lookup_join(nodes, checkpointed.select("node"), ["node"], "anti")

    def dropped_edges(self, min_item_degree: int) -> int:
        """Count the edges dropped by the cascade. A removed item contributes its slack plus the minimum degree."""
        if not self._item_losses:
            return 0
        losses = self._item_losses[-1]
        return (
            losses.figures["slack_used"] + min_item_degree * losses.part("removed").rows
        )

    def removal_steps(self) -> list[DataFrame]:
        """Return DataFrames of (side, node, step), where a node's minimum step is the one that removed it."""
        if not self._item_losses:
            return []
        removed_per_iteration = (
            losses.part("removed").frame.selectExpr(
                "node AS item_node", f"{2 * iteration} AS step"
            )
            for iteration, losses in enumerate(self._item_losses, start=2)
        )
        items = checkpoint_with_stats(
            aggregate(
                reduce(DataFrame.union, removed_per_iteration),
                ["item_node"],
                step="min(step)",
            )
        )

        # A user loses an edge one step after its item is removed, and is removed once lost edges exceed the slack.
        last_user_step = 2 * len(self._item_losses) + 1
        edges = lookup_join(self._graph, items, ["item_node"], hot=self._hot["item"])
        lost_edges = with_expressions(
            edges, step="IF(item_slack < 0, 2, step) + 1"
        ).filter(f"step <= {last_user_step}")
        losses_per_step = aggregate(
            lost_edges, ["user_node", "user_slack", "step"], n="count(*)"
        )
        users = with_expressions(
            losses_per_step, lost="sum(n) OVER (PARTITION BY user_node ORDER BY step)"
        ).filter("lost > user_slack")
        return [
            users.selectExpr("'user' AS side", "user_node AS node", "step"),
            items.frame.selectExpr("'item' AS side", "item_node AS node", "step"),
        ]

    def _user_step(self) -> _RemovedNodes:
        removed_users = self._losses("user", "item").filter(_SLACK_EXCEEDED)
        if fits_broadcast(self._users):
            return _RemovedNodes(replace(self._users, frame=removed_users))
        checkpointed = checkpoint_with_stats(removed_users, max_slack=_MAX_SLACK)
        return _RemovedNodes(checkpointed, checkpointed.figures["max_slack"])

    def _item_step(self) -> _RemovedNodes:
        losses = checkpoint_with_stats(
            self._losses("item", "user"),
            {"removed": _SLACK_EXCEEDED},
            max_slack=_MAX_SLACK,
            slack_used="coalesce(sum(least(lost, slack)), 0)",
        )
        self._item_losses.append(losses)
        return _RemovedNodes(losses.part("removed"), losses.figures["max_slack"])

    def _losses(self, side: str, other_side: str) -> DataFrame:
        """Return (node, slack, lost) for each node of ``side`` with edges to removed nodes of ``other_side``."""
        edges = self._graph
        lost_condition = f"{other_side}_slack < 0"
        if removed := self._removed.get(other_side):
            if removed.max_slack is not None:
                # Filter before the join: most edges belong to nodes with far more slack than any removed node.
                edges = edges.filter(f"{other_side}_slack <= {removed.max_slack}")
            removal_flags = removed.nodes.select(
                f"node AS {other_side}_node", "true AS gone"
            )
            edges = lookup_join(
                edges, removal_flags, [f"{other_side}_node"], hot=self._hot[other_side]
            )
            lost_condition += " OR gone"
        lost_edges = edges.filter(f"{side}_slack >= 0 AND ({lost_condition})")
        endpoints = lost_edges.selectExpr(
            f"{side}_node AS node", f"{side}_slack AS slack"
        )
        return aggregate(endpoints, ["node", "slack"], lost="count(*)")
