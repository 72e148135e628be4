"""Lookup tables with one row per user and per item, and the dense integer indexes built on them.

Users and items share one table of (side, id, values...), so a single aggregation covers both.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from reviewmart.operators.checkpoints import Measured, checkpoint_with_stats
from reviewmart.operators.frames import with_expressions
from reviewmart.operators.joins import HotKeys, lookup_join
from reviewmart.operators.numbering import with_row_index
from reviewmart.schemas import ENTITY_ID_COLUMNS

_SIDE_FILTERS = {side: f"side = '{side}'" for side in ENTITY_ID_COLUMNS}


def unpivot_ids(interactions: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each interaction into one user row and one item row, dropping null ids."""
    side_structs = ", ".join(
        f"struct('{side}' AS side, {key} AS id)"
        for side, key in ENTITY_ID_COLUMNS.items()
    )
    return interactions.selectExpr(f"inline(array({side_structs}))", *columns).filter(
        "id IS NOT NULL"
    )


def checkpoint_id_table(entities: DataFrame) -> Measured:
    """Checkpoint rows of (side, id, values...), recording the size of each side for :func:`join_id_values`."""
    return checkpoint_with_stats(entities, _SIDE_FILTERS)


def index_ids(entities: DataFrame) -> Measured:
    """Like :func:`checkpoint_id_table`, but add ``idx``: the id's zero-based index within its side, in code point order."""
    table = with_row_index(entities, ["side", "id"], "idx", _SIDE_FILTERS)
    side_offset = f"IF(side = 'user', {table.figures['item_rows']}L, 0L)"
    return replace(
        table, frame=with_expressions(table.frame, idx=f"idx - {side_offset}")
    )


def index_new_ids(new_entities: DataFrame, existing_mappings: DataFrame) -> Measured:
    """Apply :func:`index_ids` to unmapped ids, offsetting each side by its row count in ``existing_mappings``."""
    user_count, item_count = existing_mappings.selectExpr(
        "count_if(side = 'user')", "count_if(side = 'item')"
    ).first()
    table = index_ids(new_entities)
    return replace(
        table,
        frame=with_expressions(
            table.frame, idx=f"idx + IF(side = 'user', {user_count}L, {item_count}L)"
        ),
    )


def id_mappings(interactions: DataFrame) -> Measured:
    """Build a bidirectional (side, id, idx) mapping for every distinct user and item."""
    return index_ids(unpivot_ids(interactions).distinct())


def join_id_values(
    interactions: DataFrame, table: Measured, column_aliases: Mapping[str, str]
) -> DataFrame:
    """Left join user and item values from ``table`` onto each interaction. Unmatched ids get nulls.

    ``column_aliases`` maps each source column to its output name, with ``{side}`` as a placeholder for the side.
    """
    joined = interactions
    for side, key in ENTITY_ID_COLUMNS.items():
        value_columns = [
            f"{source} AS {target.format(side=side)}"
            for source, target in column_aliases.items()
        ]
        lookup = table.part(side).select(f"id AS {key}", *value_columns)
        joined = lookup_join(joined, lookup, [key], hot=HotKeys(interactions, [key]))
    return joined
