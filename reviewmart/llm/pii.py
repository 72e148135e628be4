"""Detect PII with bootstrapped contextual extraction (Brin 1998; Agichtein and Gravano 2000).

Rules find the seeds: addresses and numbers with a fixed format. The words around each identifier-like
string are its patterns, which gives a bipartite graph of patterns and instances. A pattern is promoted
if most of its instances are known to be of one kind. Its other instances are then labelled with slightly
lower confidence, and this repeats until convergence. For example, "call me on" is learned from
international phone numbers and then finds local ones that no rule matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from reviewmart.llm.arrays import find_in_sorted
from reviewmart.llm.batches import (
    with_text_annotations,
    iter_broadcast_parts,
    columns_except,
    iter_chunks,
    select_texts,
    sanitise_text,
)
from reviewmart.llm.identifiers import PREFILTER_PATTERN, PII_KINDS, find_mentions
from reviewmart.llm.sparse_joins import sparse_lookup
from reviewmart.llm.words import split_normalised_words, word_ngrams
from reviewmart.operators.checkpoints import Measured, checkpoint_with_stats
from reviewmart.operators.frames import aggregate, with_expressions, require_columns
from reviewmart.operators.joins import lookup_join

_CONTEXT_CHARACTERS_PER_WORD = 40
_PHRASES_PER_PASS = 4_000_000
_FILTER_SLOTS = 1 << 22
_ROW_KEY = ("doc_id", "digest")
_SPANS_TYPE = (
    "array<struct<kind string, start int, end int, by_rule boolean, confidence double>>"
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for promoting a pattern: up to ``context_words`` words directly before or after an instance.

    A pattern needs ``min_support`` distinct known instances of one kind. The sum of their confidences,
    divided by the pattern's total instance count plus one, must reach ``min_confidence``. The fraction
    of its occurrences in the corpus that are adjacent to an identifier must reach ``min_specificity``,
    which excludes words such as "the". A discovered instance gets ``decay`` times its pattern's
    confidence, so propagation stops after a few steps.
    """

    context_words: int = 3
    min_support: int = 3
    min_confidence: float = 0.6
    min_specificity: float = 0.3
    decay: float = 0.9

    def __post_init__(self) -> None:
        if min(self.context_words, self.min_support) < 1 or not (
            0 < self.decay < 1 and self.min_confidence > 0
        ):
            raise ValueError(
                "Sizes and the confidence must be positive, and the decay between 0 and 1"
            )


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Add a ``spans`` column listing the PII in each row's full ``text``, sorted by start and then kind.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive), ``by_rule`` and ``confidence``.
    Rule matches are always included and may overlap across kinds. A discovered identifier is marked
    wherever it occurs. ``seeds`` (kind, value) adds known identifiers of any kind. Like all discoverable
    identifiers, they must have 6 to 254 characters and contain a digit, "@", "_" or "[at]". Confidence
    ties go to the kind that sorts last.

    A null or empty text has no spans. Rows with null or duplicate IDs remain separate, and duplicates
    do not increase a pattern's support. Other columns pass through unchanged, except that an existing
    ``spans`` column is replaced. Empty input gives empty output.
    """
    require_columns(docs, ["doc_id", "text"])
    digest = xxhash64("text").alias("digest")
    candidate_docs = docs.filter(sanitise_text().rlike(PREFILTER_PATTERN)).select(
        "doc_id", digest, "text"
    )
    mentions = checkpoint_with_stats(
        _extract_mentions(candidate_docs, settings), columnar=True
    ).frame

    all_seeds = mentions.select("kind", "value")
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select("kind", "value"))
    known_instances = _bootstrap(
        _build_pattern_edges(mentions, docs, settings), all_seeds.dropna(), settings
    )

    inferred_matches = lookup_join(
        mentions.filter("kind IS NULL").drop("kind"),
        known_instances,
        ["value"],
        "inner",
    )
    rule_matches = with_expressions(
        mentions.filter("kind IS NOT NULL"), confidence="1D", by_rule="true"
    )
    kind_rank = array_position(lit(list(PII_KINDS)), col("kind"))
    matches = rule_matches.unionByName(
        with_expressions(inferred_matches, by_rule="false")
    ).withColumn("rank", kind_rank)
    span_sql = "struct(kind, start, end, by_rule, confidence) AS span"
    spans = checkpoint_with_stats(
        aggregate(
            matches,
            _ROW_KEY,
            spans=f"sort_array(collect_set(struct(start, rank, {span_sql}))).span",
        )
    )

    rows = docs.select(
        "doc_id", digest, struct(*columns_except(docs, ["spans"])).alias("whole")
    )
    return sparse_lookup(rows, spans, _ROW_KEY, null_safe=True).selectExpr(
        "whole.*", f"coalesce(spans, CAST(array() AS {_SPANS_TYPE})) AS spans"
    )


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder for its kind, such as ``<EMAIL>``.

    All rows and columns are preserved. Overlapping spans are merged and use the first span's placeholder.
    Null texts and texts without spans are unchanged.
    """

    @arrow_udf("string")
    def redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(_redact, texts.to_pylist(), spans.to_pylist()), pa.string())

    annotated_docs = find_personal_data(
        docs.selectExpr("doc_id", "text", "struct(*) AS original"), seeds, settings
    )
    has_pii = F.size("spans") > 0
    text = col("original.text")
    redacted_text = coalesce(
        redact_texts(when(has_pii, make_valid_utf8(text)), "spans"), text
    )
    return annotated_docs.select(
        *(
            (redacted_text if name == "text" else col("original")[name]).alias(name)
            for name in docs.columns
        )
    )


def _extract_mentions(texts: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Return one row per rule match or candidate. Each pattern is a phrase hash and whether it follows the mention."""
    context_chars = settings.context_words * _CONTEXT_CHARACTERS_PER_WORD
    ngram_sizes = range(1, settings.context_words + 1)

    def annotate_chunk(chunk: pa.Array) -> tuple:
        mentions_per_text = [[] for _ in range(len(chunk))]
        patterns = []
        contexts = []
        for mentions, text in zip(mentions_per_text, chunk.to_pylist()):
            for start, end, kind in find_mentions(text):
                patterns.append([])
                mentions.append((start, end, kind, text[start:end], patterns[-1]))
                contexts += [
                    text[max(start - context_chars, 0) : start],
                    text[end : end + context_chars],
                ]
        words = split_normalised_words(pa.array(contexts, pa.string()))
        hashes = words.hashes()
        for size in ngram_sizes:
            phrases, offsets = word_ngrams(hashes, words.bounds, size)
            for context_index in np.flatnonzero(np.diff(offsets)).tolist():
                mention_index, follows = divmod(context_index, 2)
                adjacent_index = (
                    offsets[context_index]
                    if follows
                    else offsets[context_index + 1] - 1
                )
                patterns[mention_index].append((phrases[adjacent_index], bool(follows)))
        return (mentions_per_text,)

    mention_schema = "start int, end int, kind string, value string, patterns array<struct<phrase bigint, follows boolean>>"
    return with_text_annotations(
        texts, annotate_chunk, f"found array<struct<{mention_schema}>>"
    ).selectExpr(*_ROW_KEY, "inline(found)")


def _build_pattern_edges(
    mentions: DataFrame, docs: DataFrame, settings: BootstrapSettings
) -> Measured:
    """Return distinct (``pattern``, ``value``) edges for patterns that meet the support and specificity thresholds."""
    cooccurrences = aggregate(
        mentions.selectExpr("value", "inline(patterns)"),
        ["phrase", "follows", "value"],
        n="count(*)",
    )
    pattern_totals = aggregate(
        cooccurrences, ["phrase", "follows"], instances="count(*)", beside="sum(n)"
    )
    frequent_patterns = checkpoint_with_stats(
        pattern_totals.filter(f"instances >= {settings.min_support}")
    )
    pattern_stats = frequent_patterns.frame.join(
        _count_pattern_occurrences(frequent_patterns, docs, settings), "phrase"
    )
    specific_patterns = checkpoint_with_stats(
        pattern_stats.filter(f"beside >= {settings.min_specificity} * occurrences")
    )
    edges = lookup_join(
        cooccurrences, specific_patterns, ["phrase", "follows"], "inner"
    )
    return checkpoint_with_stats(
        edges.selectExpr("xxhash64(phrase, follows) AS pattern", "instances", "value")
    )


def _count_pattern_occurrences(
    patterns: Measured, docs: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Count the occurrences of each pattern's phrase in the corpus, whether or not adjacent to an identifier."""

    def count_phrases(broadcast_phrases: Broadcast) -> DataFrame:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            phrases = broadcast_phrases.value
            prefilter = np.zeros(_FILTER_SLOTS, bool)
            prefilter[phrases & (_FILTER_SLOTS - 1)] = True
            counts = np.zeros(len(phrases), np.int64)
            for chunk in iter_chunks(batches):
                words = split_normalised_words(chunk["text"])
                hashes = words.hashes()
                for size in range(1, settings.context_words + 1):
                    ngrams, _ = word_ngrams(hashes, words.bounds, size)
                    indices = find_in_sorted(
                        phrases, ngrams[prefilter[ngrams & (_FILTER_SLOTS - 1)]]
                    )
                    np.add.at(counts, indices[indices >= 0], 1)
            yield pa.record_batch(
                {"phrase": phrases[counts > 0], "n": counts[counts > 0]}
            )

        partial_counts = select_texts(docs).mapInArrow(
            count_partition, "phrase bigint, n bigint"
        )
        return checkpoint_with_stats(
            aggregate(partial_counts, ["phrase"], occurrences="sum(n)")
        ).frame

    counts_per_pass = [
        docs.sparkSession.range(0).selectExpr("id AS phrase", "id AS occurrences")
    ]
    for table in iter_broadcast_parts(
        patterns.frame.select("phrase"), "phrase", patterns.rows, _PHRASES_PER_PASS
    ):
        broadcast_phrases = docs.sparkSession.sparkContext.broadcast(
            np.unique(table["phrase"].to_numpy())
        )
        counts_per_pass.append(count_phrases(broadcast_phrases))
        broadcast_phrases.destroy()
    return reduce(DataFrame.union, counts_per_pass)


def _bootstrap(
    edges: Measured, seeds: DataFrame, settings: BootstrapSettings
) -> Measured:
    """Propagate seed labels and return ``value``, ``kind`` and ``confidence`` for every seed or discovered instance."""
    known_instances = checkpoint_with_stats(
        aggregate(seeds, ["value"], kind="max(kind)", confidence="1D")
    )
    while edges.rows:
        pattern_scores = aggregate(
            lookup_join(edges.frame, known_instances, ["value"], "inner"),
            ["pattern", "kind"],
            support="count(*)",
            confidence="round(sum(confidence) / (max(instances) + 1), 9)",
        )
        promoted_patterns = pattern_scores.filter(
            f"support >= {settings.min_support} AND confidence >= {settings.min_confidence}"
        )
        extracted_instances = lookup_join(
            edges.frame, checkpoint_with_stats(promoted_patterns), ["pattern"], "inner"
        )
        candidate_labels = known_instances.frame.selectExpr(
            "value", "true AS settled", "confidence", "kind"
        ).union(
            extracted_instances.selectExpr(
                "value", "false", f"confidence * {settings.decay}D", "kind"
            )
        )
        best_labels = aggregate(
            candidate_labels, ["value"], best="max(struct(settled, confidence, kind))"
        )
        previous_count = known_instances.rows
        known_instances = checkpoint_with_stats(
            best_labels.select("value", "best.kind", "best.confidence")
        )
        if known_instances.rows == previous_count:
            break
    return known_instances


def _redact(text: str | None, spans: list[dict]) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
