"""Compute the k-core of a graph for several values of k.

All cores are pruned in the same iterations, so the sweep needs no more iterations than the threshold
that converges last. A table holds each node's degree per threshold, null once the node is removed. Each
iteration propagates only the nodes that just dropped below k and decrements their neighbours' degrees.

Cores are nested, so the edges for the lowest unconverged threshold cover all higher ones. The edge list
is rewritten whenever a quarter of it has been pruned, so later iterations scan fewer rows.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from reviewmart.functions.values import sparsity
from reviewmart.operators.checkpoints import Measured, checkpoint_with_stats
from reviewmart.operators.frames import aggregate, with_expressions, create_report_df
from reviewmart.operators.ids import unpivot_ids
from reviewmart.operators.joins import HotKeys, lookup_join
from reviewmart.schemas import USER_ITEM_KEY, ENTITY_ID_COLUMNS

log = logging.getLogger(__name__)

_REWRITE_RATIO_THRESHOLD = 0.75
_ROWS_PER_TASK = 100_000


def threshold_sweep(pairs: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Return the size, sparsity and retention of the k-core of the distinct ``pairs`` for each threshold."""
    graph = _Graph(
        checkpoint_with_stats(
            pairs.select(*USER_ITEM_KEY).dropna().distinct(), columnar=True
        )
    )
    sizes = _compute_core_sizes(graph, sorted(set(thresholds)))
    rows = [(k, *sizes[k]) for k in thresholds]
    report = create_report_df(
        pairs.sparkSession, rows, "k int, pairs bigint, users bigint, items bigint"
    )
    return with_expressions(
        report,
        sparsity=sparsity("pairs", "users", "items"),
        retention=f"try_divide(pairs, {graph.rows})",
    )


def _compute_core_sizes(
    graph: "_Graph", active_thresholds: list[int]
) -> dict[int, tuple[int, ...]]:
    """Return the pair, user and item counts of each k-core. Thresholds must be in ascending order."""
    degree_counts = aggregate(
        unpivot_ids(graph.edges), ["side", "id"], degree="count(*)"
    )
    degrees = degree_counts.selectExpr(
        "side", "id", *(f"degree AS `degree_{k}`" for k in active_thresholds)
    )
    sizes, expected_rows = {}, graph.rows
    while active_thresholds:
        nodes = _evaluate_thresholds(degrees, active_thresholds, expected_rows)
        for k in active_thresholds:
            sizes[k] = (
                nodes.figures[f"pairs_{k}"],
                *(nodes.part(f"{side}_{k}").rows for side in ENTITY_ID_COLUMNS),
            )
        if active_thresholds := [
            k for k in active_thresholds if nodes.figures[f"short_{k}"]
        ]:
            if (
                nodes.figures[f"pairs_{active_thresholds[0]}"]
                < _REWRITE_RATIO_THRESHOLD * graph.rows
            ):
                graph = graph.among(nodes, active_thresholds[0])
            log.debug(
                "A step for the thresholds %s reads %d edges",
                active_thresholds,
                graph.rows,
            )
            degrees = graph.degrees_without_fallen(nodes, active_thresholds)
            expected_rows = nodes.rows
    return sizes


def _evaluate_thresholds(
    degrees: DataFrame, thresholds: list[int], expected_rows: int
) -> Measured:
    """Checkpoint the degrees, counting the nodes and pairs per threshold and the nodes below any threshold."""
    below_threshold = " OR ".join(f"`degree_{k}` < {k}" for k in thresholds)
    filters = {
        f"fallen_{side}": f"side = '{side}' AND ({below_threshold})"
        for side in ENTITY_ID_COLUMNS
    }
    metrics = {}
    for k in thresholds:
        filters |= {
            f"{side}_{k}": f"side = '{side}' AND `degree_{k}` IS NOT NULL"
            for side in ENTITY_ID_COLUMNS
        }
        metrics[f"short_{k}"] = f"count_if(`degree_{k}` < {k})"
        metrics[f"pairs_{k}"] = f"coalesce(sum(`degree_{k}`), 0) DIV 2"
    coalesced_df = degrees.coalesce(expected_rows // _ROWS_PER_TASK + 1)
    return checkpoint_with_stats(
        coalesced_df, filters, expected_rows=expected_rows, **metrics
    )


class _Graph:
    """A checkpointed edge list. Stale edges of pruned nodes are harmless because those nodes have no degree."""

    def __init__(self, edges: Measured) -> None:
        self.rows = edges.rows
        self.edges = edges.frame.coalesce(edges.rows // _ROWS_PER_TASK + 1)
        self._hot = {
            side: HotKeys(self.edges, [key]) for side, key in ENTITY_ID_COLUMNS.items()
        }

    def among(self, nodes: Measured, k: int) -> "_Graph":
        """Return the subgraph induced by the nodes with a non-null degree at threshold ``k``."""
        edges = self.edges
        for side in ENTITY_ID_COLUMNS:
            edges = self._ending_in(edges, side, nodes.part(f"{side}_{k}"))
        return _Graph(
            checkpoint_with_stats(edges, expected_rows=nodes.figures[f"pairs_{k}"])
        )

    def degrees_without_fallen(
        self, nodes: Measured, thresholds: list[int]
    ) -> DataFrame:
        """Prune the nodes below each of the ascending thresholds and decrement their neighbours' degrees."""
        pruned_flags = [f"`degree_{k}` < {k} AS `lost_{k}`" for k in thresholds]
        flag_columns = [f"`lost_{k}`" for k in thresholds]
        decrements = [
            unpivot_ids(
                self._ending_in(self.edges, side, pruned, *pruned_flags), *flag_columns
            ).filter(f"side != '{side}'")
            for side in ENTITY_ID_COLUMNS
            if (pruned := nodes.part(f"fallen_{side}")).rows
        ]
        remaining_df = nodes.frame.filter(
            f"`degree_{thresholds[0]}` >= {thresholds[0]}"
        )
        changes = remaining_df.unionByName(
            reduce(DataFrame.union, decrements), allowMissingColumns=True
        )
        degree_exprs = {
            f"degree_{k}": f"max(IF(`degree_{k}` >= {k}, `degree_{k}`, NULL)) - count_if(`lost_{k}`)"
            for k in thresholds
        }
        return aggregate(changes, ["side", "id"], **degree_exprs).filter(
            f"`degree_{thresholds[0]}` IS NOT NULL"
        )

    def _ending_in(
        self, edges: DataFrame, side: str, nodes: Measured, *extra_exprs: str
    ) -> DataFrame:
        endpoints = nodes.select(f"id AS {ENTITY_ID_COLUMNS[side]}", *extra_exprs)
        return lookup_join(
            edges, endpoints, [ENTITY_ID_COLUMNS[side]], "inner", hot=self._hot[side]
        )
