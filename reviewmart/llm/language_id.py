"""Language identification using prediction by partial matching, or PPM (Cleary and Witten 1984; Moffat 1990).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed, after an escape from each longer context (method C, with exclusion).
Counts are frozen after training, and each text is assigned the language that encodes it in the fewest
bits. Text is lowercased first so that capitalisation does not affect the prediction.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    least,
    lit,
    map_from_arrays,
    octet_length,
    struct,
    try_divide,
    try_element_at,
)

from reviewmart.llm.arrays import find_in_sorted, from_list_array
from reviewmart.llm.batches import (
    with_text_annotations,
    columns_except,
    partial_sums,
    iter_chunks,
    select_texts,
    sanitise_text,
)
from reviewmart.llm.words import byte_ngrams
from reviewmart.operators.checkpoints import checkpoint_with_stats
from reviewmart.operators.frames import aggregate, with_expressions, require_columns
from reviewmart.operators.joins import lookup_join

UNDETERMINED = "und"

_ALPHABET_SIZE = 256
_NODES_PER_PASS = 2_000_000
# Minimum compression saving for a text, as a fraction of the saving on the language's training data.
_MIN_SAVING = 0.5
# Extra bits allowed per text, since a single rare word can dominate the bit rate of a short text.
_SPARE_BITS = 32
# Best prediction within a group of languages. ``odds`` is the group's total probability divided by that of the best.
_PREDICTION_SCHEMA = "bits double, lang_pred string, odds double, bits_per_byte double"

# All contexts of one length: sorted context keys, their escape code lengths,
# sorted (context, next byte) keys, and the code lengths of those bytes.
TreeLevel = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModels:
    """Per-language context trees, with levels keyed by context length, and mean bits per training byte."""

    order: int
    trees: dict[str, dict[int, TreeLevel]]
    rates: dict[str, float]


def train_language_models(
    docs: DataFrame, order: int = 3, max_nodes: int | None = None
) -> LanguageModels:
    """Train PPM models with contexts of up to ``order`` bytes on the full ``text`` of each row with a ``lang``.

    By default the trees keep every (context, byte) pair, using at most 32 bytes of driver memory each.
    If ``max_nodes`` is set and exceeded, each language gets an equal node budget for its most frequent pairs
    and backs off to shorter contexts for the rest. Null and empty texts are ignored, and duplicate rows
    are counted each time.
    """
    require_columns(docs, ["text", "lang"])
    if not 0 <= order <= 6:
        raise ValueError("The order must be between 0 and 6")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for chunk in iter_chunks(batches):
            for lang in chunk["lang"].unique():
                grams, _ = byte_ngrams(
                    pc.utf8_lower(chunk["text"].filter(pc.equal(chunk["lang"], lang))),
                    order + 1,
                )
                grams, counts = np.unique(grams, return_counts=True)
                yield pa.table(
                    {
                        "lang": pa.repeat(lang, len(grams)),
                        "gram": grams.astype(np.int64),
                        "n": counts,
                    }
                )

    labelled = with_expressions(select_texts(docs, "lang"), lang="string(lang)").filter(
        "lang IS NOT NULL"
    )
    counts = labelled.mapInArrow(
        lambda batches: partial_sums(count_ngrams(batches), ["lang", "gram"]),
        "lang string, gram bigint, n bigint",
    )
    suffixes = with_expressions(
        with_expressions(counts, depth=f"explode(sequence(0, {order}))"),
        gram=_gram_suffix("depth + 1"),
    )
    nodes = _prune_by_count(
        aggregate(suffixes, ["lang", "depth", "gram"], n="sum(n)"), max_nodes
    )
    contexts = _compute_code_lengths(nodes).toArrow().sort_by("context")

    trees, rates = {}, {}
    for lang in sorted(contexts["lang"].unique().to_pylist()):
        tree = contexts.filter(pc.equal(contexts["lang"], lang))
        depths = tree["depth"].unique().to_pylist()
        trees[lang] = {
            depth: _build_level(tree.filter(pc.equal(tree["depth"], depth)))
            for depth in depths
        }
        deepest_level = tree.filter(pc.equal(tree["depth"], max(depths)))
        rates[lang] = (
            pc.sum(deepest_level["spent_bits"]).as_py()
            / pc.sum(deepest_level["coded_bytes"]).as_py()
        )
    return LanguageModels(order, trees, rates)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to each row, based only on its full ``text``.

    ``score`` is the posterior probability of the predicted language under a uniform prior. Ties go to the
    language that sorts first. Null texts and texts without letters get ``und`` with score 0 and null
    ``bits_per_byte``, as do all texts if ``models`` has no languages. Duplicate rows get identical results,
    and existing columns with the output names are replaced.

    If the trees exceed the broadcast limit, languages are scored in groups, with one pass over the texts per group.
    """
    require_columns(docs, ["text"])
    input_struct = struct(
        *columns_except(docs, ["lang_pred", "score", "bits_per_byte"])
    ).alias("whole")
    predictions = docs.select(
        input_struct,
        array().cast(f"array<struct<{_PREDICTION_SCHEMA}>>").alias("verdicts"),
    )
    broadcast_trees = None
    for group in _iter_broadcast_groups(models):
        if broadcast_trees is not None:
            predictions = checkpoint_with_stats(predictions, columnar=True).frame
            broadcast_trees.destroy()
        broadcast_trees = docs.sparkSession.sparkContext.broadcast(group)
        scored = with_text_annotations(
            with_expressions(predictions, text="whole.text"),
            _make_language_scorer(broadcast_trees, models.order),
            _PREDICTION_SCHEMA,
        )
        predictions = scored.selectExpr(
            "whole",
            "concat(verdicts, array(struct(bits, lang_pred, odds, bits_per_byte))) AS verdicts",
        )
    total_odds_sql = "aggregate(verdicts, 0D, (total, other) -> total + other.odds * pow(2, best.bits - other.bits))"
    return with_expressions(predictions, best="array_min(verdicts)").selectExpr(
        "whole.*",
        "best.lang_pred",
        f"coalesce(1 / {total_odds_sql}, 0D) AS score",
        "best.bits_per_byte",
    )


def filter_known_languages(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows whose text is in one of the trained languages, preserving all columns.

    A row is dropped if its text is null or has no letters, if no language reaches ``min_score``, or if the
    best language needs more than ``max_bits_per_byte`` (8 means no compression). It is also dropped if that
    model saves well under half the bits per byte it saves on its training data, as happens with another
    language in the same script. Shorter texts get a wider tolerance. If ``models`` has no languages, scoring
    is skipped and only texts without letters are dropped.
    """
    if not models.trees:
        return docs.filter(sanitise_text().rlike(r"\p{L}"))
    scored = identify_languages(docs.selectExpr("struct(*) AS whole", "text"), models)
    thresholds = [8 - _MIN_SAVING * (8 - rate) for rate in models.rates.values()]
    lang_threshold = try_element_at(
        map_from_arrays(lit(list(models.rates)), lit(thresholds)), "lang_pred"
    )
    threshold = least(
        lang_threshold + try_divide(lit(_SPARE_BITS), octet_length("text")),
        lit(max_bits_per_byte),
    )
    return scored.filter(
        (col("score") >= min_score) & (col("bits_per_byte") <= threshold)
    ).select("whole.*")


def byte_code_lengths(tree: dict[int, TreeLevel], grams: np.ndarray) -> np.ndarray:
    """Return the exact code length in bits of each n-gram's last byte, given the preceding bytes."""
    bits = np.zeros(len(grams))
    pending = np.argsort(grams)
    for depth in sorted(tree, reverse=True):
        context_keys, escape_bits, symbol_keys, symbol_bits = tree[depth]
        suffixes = grams[pending] % _ALPHABET_SIZE ** (depth + 1)
        symbol_idx = find_in_sorted(symbol_keys, suffixes)
        bits[pending[symbol_idx >= 0]] += symbol_bits[symbol_idx[symbol_idx >= 0]]
        pending = pending[symbol_idx < 0]
        context_idx = find_in_sorted(
            context_keys, suffixes[symbol_idx < 0] // _ALPHABET_SIZE
        )
        bits[pending[context_idx >= 0]] += escape_bits[context_idx[context_idx >= 0]]
    bits[pending] += np.log2(_ALPHABET_SIZE)
    return bits


def _iter_broadcast_groups(
    models: LanguageModels,
) -> Iterator[dict[str, dict[int, TreeLevel]]]:
    """Yield groups of trees that each fit in one broadcast.

    An oversized tree gets its own group. If there are no trees, a single empty group is yielded.
    """
    group, group_size = {}, 0
    for lang, tree in models.trees.items():
        num_nodes = sum(len(symbol_keys) for _, _, symbol_keys, _ in tree.values())
        if group and group_size + num_nodes > _NODES_PER_PASS:
            yield group
            group, group_size = {}, 0
        group[lang], group_size = tree, group_size + num_nodes
    yield group


def _make_language_scorer(
    broadcast_trees: Broadcast, order: int
) -> Callable[[pa.Array], tuple]:
    def score_texts(texts: pa.Array) -> tuple:
        languages = np.array([*broadcast_trees.value, UNDETERMINED], object)
        trees = broadcast_trees.value.values()
        best_idx, (min_bits, odds, bits_per_byte) = np.full(len(texts), -1), np.zeros(
            (3, len(texts))
        )
        is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(trees)
        if is_scorable.any():
            grams, offsets = byte_ngrams(
                pc.utf8_lower(texts.filter(is_scorable)), order + 1
            )
            encoded = pa.array(grams).dictionary_encode()
            unique_grams = encoded.dictionary.to_numpy().astype(np.int64)
            gram_idx = encoded.indices.to_numpy().astype(np.intp)
            bits = np.stack(
                [
                    np.add.reduceat(
                        byte_code_lengths(tree, unique_grams)[gram_idx], offsets[:-1]
                    )
                    for tree in trees
                ]
            )
            best_idx[is_scorable], min_bits[is_scorable] = bits.argmin(
                axis=0
            ), bits.min(axis=0)
            odds[is_scorable], bits_per_byte[is_scorable] = np.exp2(
                min_bits[is_scorable] - bits
            ).sum(axis=0), min_bits[is_scorable] / np.diff(offsets)
        return (
            pa.array(min_bits, mask=~is_scorable),
            languages[best_idx],
            odds,
            pa.array(bits_per_byte, mask=~is_scorable),
        )

    return score_texts


def _gram_suffix(count: str) -> str:
    return f"gram & (shiftleft(1L, 8 * ({count})) - 1)"


def _prune_by_count(nodes: DataFrame, max_nodes: int | None) -> DataFrame:
    """Prune the least frequent nodes. A byte's count is never lower in a shorter context, so the tree stays valid."""
    checkpointed = checkpoint_with_stats(nodes)
    if max_nodes is None or checkpointed.rows <= max_nodes:
        return checkpointed.frame
    budget_per_lang = (
        max_nodes // checkpointed.frame.select("lang").distinct().count()
        - _ALPHABET_SIZE
    )
    if budget_per_lang < 0:
        raise ValueError(
            f"max_nodes must allow at least {_ALPHABET_SIZE} nodes per language"
        )
    histogram = aggregate(
        checkpointed.frame.filter("depth > 0"), ["lang", "n"], nodes="count(*)"
    )
    cumulative = with_expressions(
        histogram, nodes="sum(nodes) OVER (PARTITION BY lang ORDER BY n DESC)"
    )
    cutoffs = checkpoint_with_stats(
        aggregate(
            cumulative, ["lang"], cutoff=f"max(IF(nodes > {budget_per_lang}, n, 0))"
        )
    )
    return (
        lookup_join(checkpointed.frame, cutoffs, ["lang"])
        .filter("depth = 0 OR n > cutoff")
        .drop("cutoff")
    )


def _compute_code_lengths(nodes: DataFrame) -> DataFrame:
    """Return one row per context, with the code lengths of its escape symbol and of each observed byte.

    After an escape, the shorter context excludes the bytes observed in the longer one. This scales all
    its probabilities by the same factor, which is included in the escape code length here.
    """
    context_cols = ("lang", "depth", "context")
    nodes = with_expressions(
        nodes, context="shiftright(gram, 8)", suffix=_gram_suffix("depth")
    )
    nodes = with_expressions(
        nodes, total=f"sum(n + 1) OVER (PARTITION BY {', '.join(context_cols)})"
    )
    lower_order = nodes.selectExpr(
        "lang",
        "depth + 1 AS depth",
        "gram AS suffix",
        "n AS n_below",
        "total AS total_below",
    )
    # Spark may underestimate the node table and try to broadcast it. A sort-merge join works at any size.
    joined = nodes.join(lower_order.hint("merge"), ["lang", "depth", "suffix"], "left")
    joined = joined.fillna({"n_below": 1, "total_below": _ALPHABET_SIZE})
    return aggregate(
        joined,
        context_cols,
        escape_bits="log2(max(total) / count(*)) + log2((max(total_below) - sum(n_below)) / max(total_below))",
        followers="sort_array(collect_list(struct(gram, log2(total / n) AS bits)))",
        coded_bytes="sum(n)",
        spent_bits="sum(n * log2(total / n))",
    ).select(
        *context_cols,
        "escape_bits",
        "coded_bytes",
        "spent_bits",
        "followers.gram",
        "followers.bits",
    )


def _build_level(contexts: pa.Table) -> TreeLevel:
    grams, bits = (from_list_array(contexts[name])[0] for name in ("gram", "bits"))
    return (
        contexts["context"].to_numpy(),
        contexts["escape_bits"].to_numpy(),
        grams,
        bits,
    )
