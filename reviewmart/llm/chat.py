"""Format conversations as training text segments with loss flags, using a declarative chat template.

A state machine over the roles validates the turn order. Formatting never collects a conversation into
one row or one task: turns are numbered in chunks, and each chunk gets its starting position and state
from aggregates of the preceding chunks.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby, islice, starmap
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    isnull,
    lit,
    replace,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewmart.llm.batches import iter_rows, sanitise_text
from reviewmart.operators.checkpoints import checkpoint_with_stats
from reviewmart.operators.frames import aggregate, with_expressions, require_columns
from reviewmart.operators.joins import lookup_join

_TURNS_PER_CHUNK = 4096
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class ChatTemplate:
    """The turn format and allowed role order. Defaults follow ChatML.

    A turn is ``turn_start``, the role, a newline, the text, ``turn_end`` and ``separator``. The loss mask
    covers the text of the ``trained_roles``, plus their ``turn_end`` if ``train_on_end`` is set.

    In a text or role, ``escape`` is doubled, and inserted after the first character of each marker and
    ``reserved`` string. In a role it is also inserted before each newline. This prevents turn injection,
    and replacing each escape sequence with its second character restores the original.

    The state machine's state is the previous turn's role. A conversation must start with a role in
    ``opening``, follow ``transitions``, and end with a role in ``closing``.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    escape: str = "\\"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False
    opening: tuple[str, ...] = ("system", "user")
    transitions: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    closing: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or self.escape == "\n":
            raise ValueError("The escape must be one character other than a line break")
        for control in self.controls:
            if len(control) < 2 or self.escape in control or "\n" in control:
                raise ValueError(
                    f"{control!r} needs two or more characters, without the escape or a line break"
                )
            if any(
                other.startswith(control[offset:])
                for other in self.controls
                for offset in range(1, len(control))
            ):
                raise ValueError(
                    f"{control!r} could be completed by the beginning of a marker"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings that only the template may emit."""
        return self.turn_start, self.turn_end, *self.reserved

    def escaped(self, text: Column) -> Column:
        """Escape all control strings and escape characters in ``text``."""
        text = replace(text, lit(self.escape), lit(2 * self.escape))
        for control in self.controls:
            text = replace(
                text, lit(control), lit(control[0] + self.escape + control[1:])
            )
        return text

    def unescape(self, text: str) -> str:
        """Restore an escaped text or role to its original value."""
        return re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", text)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each turn (conv_id, turn, role, text) as a row of ``conv_id``, ``position``, ``problem``, ``segments``.

    Each segment has a ``text`` and a ``loss`` flag. Concatenating them by the zero-based ``position``
    gives the formatted conversation. ``problem`` is null, or describes how the turn violates the template's
    order. Invalid turns are still formatted, and validation continues from their role.

    Rows are ordered by turn (nulls last), with ties broken by role and text. Duplicates are kept. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Texts are
    never truncated, other columns are ignored, and empty input gives empty output.
    """
    require_columns(turns_df, ["conv_id", "turn", "role", "text"])
    ordered_df = _with_turn_order(
        turns_df.select("conv_id", "turn", sanitise_text("role"), sanitise_text())
    )
    role, state = col("role"), col("state")

    is_valid_transition = lit(False)
    for previous_role, next_roles in template.transitions.items():
        is_valid_transition |= (state == previous_role) & role.isin(*next_roles)
    validation_error = (
        when(isnull("turn"), "has no turn number")
        .when(col("turn") == col("previous_turn"), "repeats a turn number")
        .when(
            state.isNull() & ~role.isin(*template.opening),
            format_string("'%s' cannot open", role),
        )
        .when(
            state.isNotNull() & ~is_valid_transition,
            format_string("'%s' cannot follow '%s'", role, state),
        )
        .when(
            col("is_last") & ~role.isin(*template.closing),
            format_string("'%s' cannot close", role),
        )
    )

    def make_segment(text: Column, loss: Column) -> Column:
        return struct(text.alias("text"), loss.alias("loss"))

    escaped_role = replace(
        template.escaped(role), lit("\n"), lit(template.escape + "\n")
    )
    is_trained_role = role.isin(*template.trained_roles)
    segments = array(
        make_segment(
            concat(lit(template.turn_start), escaped_role, lit("\n")), lit(False)
        ),
        make_segment(template.escaped(col("text")), is_trained_role),
        make_segment(
            lit(template.turn_end), is_trained_role & lit(template.train_on_end)
        ),
        make_segment(lit(template.separator), lit(False)),
    )
    return ordered_df.select(
        "conv_id",
        "position",
        validation_error.alias("problem"),
        segments.alias("segments"),
    )


def parse_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of :func:`format_conversations` and compute audit digests for each conversation.

    ``turns_sha256`` hashes each turn as role, newline, text, newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text of segments flagged with ``loss``. ``valid`` is true if no turn has a ``problem``.
    SHA-256 must be computed sequentially, so each conversation streams through one task, turn by turn.
    """
    start, end, separator, escape = map(
        re.escape,
        (template.turn_start, template.turn_end, template.separator, template.escape),
    )
    turn_pattern = re.compile(
        f"{start}((?:{escape}.|[^\n{escape}])*+)\n(.*?){end}{separator}", re.DOTALL
    )

    def digest_conversation(conv_id: int | None, rows: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = Counter()
        is_valid = True
        for row in rows:
            formatted_text = "".join(segment["text"] for segment in row["segments"])
            loss_text = template.unescape(
                "".join(
                    segment["text"] for segment in row["segments"] if segment["loss"]
                )
            )
            parsed_turns = turn_pattern.findall(formatted_text)
            turns_hash.update(
                "".join(
                    f"{template.unescape(part)}\n"
                    for turn in parsed_turns
                    for part in turn
                ).encode()
            )
            loss_hash.update(loss_text.encode())
            counts.update(
                n_turns=len(parsed_turns),
                loss_chars=len(loss_text),
                formatted_chars=len(formatted_text),
            )
            is_valid &= row["problem"] is None
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        return {"conv_id": conv_id, **counts, **digests, "valid": is_valid}

    schema = StructType.fromDDL(
        f"conv_id {formatted_df.schema['conv_id'].dataType.simpleString()}, n_turns bigint, turns_sha256 string,"
        " loss_chars bigint, loss_sha256 string, formatted_chars bigint, valid boolean"
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation_digests = starmap(
            digest_conversation, groupby(iter_rows(batches), itemgetter("conv_id"))
        )
        while batch_rows := list(islice(conversation_digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return (
        formatted_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(digest_partition, schema)
    )


def _with_turn_order(turns_df: DataFrame) -> DataFrame:
    """Add ``position``, ``previous_turn``, ``is_last`` and ``state`` (the previous role, null for the first turn)."""
    chunk_key = ["conv_id", "stretch"]
    turns_df = with_expressions(
        turns_df, stretch=f"bigint(turn) DIV {_TURNS_PER_CHUNK}"
    )
    conversation_window = "OVER (PARTITION BY conv_id ORDER BY stretch NULLS LAST)"
    chunk_boundaries_df = aggregate(
        turns_df, chunk_key, size="count(*)", last="max(struct(turn, role))"
    ).selectExpr(
        *chunk_key,
        f"sum(size) {conversation_window} - size AS earlier",
        f"lag(last.role) {conversation_window} AS entry_state",
        f"lead(size) {conversation_window} IS NOT NULL AS continued",
    )
    joined_df = lookup_join(
        turns_df,
        checkpoint_with_stats(chunk_boundaries_df.where("earlier > 0 OR continued")),
        chunk_key,
        null_safe=True,
    )
    chunk_window = "OVER (PARTITION BY conv_id, stretch ORDER BY turn, role, text)"
    return with_expressions(
        joined_df,
        position=f"coalesce(earlier, 0) + row_number() {chunk_window} - 1",
        previous_turn=f"lag(turn) {chunk_window}",
        state=f"coalesce(lag(role) {chunk_window}, entry_state)",
        is_last=f"lead(role) {chunk_window} IS NULL AND NOT coalesce(continued, false)",
    )
