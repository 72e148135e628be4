"""Detect test items in training documents: BM25 retrieval, then verification of question and answer overlap.

Spark builds a BM25 index of the items. Its terms are word n-grams, which are far more selective than
single words, and its entries are the items, with long ones split into overlapping segments. Each
document is split into overlapping passages, so that a copied segment falls entirely within one. Each
passage is a query: block-max WAND retrieves all entries above their thresholds, and each candidate is
verified by its word overlap with the document. The thresholds are low enough to retrieve every leak.

The index is broadcast to avoid shuffling the corpus. An index too large for one broadcast is split
into parts of bounded size, and the corpus is scanned once per part.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, regexp_extract, struct

from reviewmart.llm.arrays import (
    lengths_to_offsets,
    distinct,
    find_in_sorted,
    from_list_array,
    element_row_indices,
    positions_in_row,
    to_list_array,
)
from reviewmart.llm.batches import (
    with_text_annotations,
    iter_broadcast_parts,
    columns_except,
    task_count,
)
from reviewmart.llm.wand import build_inverted_index, search
from reviewmart.llm.words import split_normalised_words, word_ngrams
from reviewmart.operators.checkpoints import Measured, checkpoint_with_stats
from reviewmart.operators.frames import aggregate, with_expressions, require_columns
from reviewmart.operators.joins import lookup_join

_ITEMS_PER_TASK = 20_000
_POSTINGS_PER_PART = 1_000_000
_FILTER_SLOTS = 1 << 22
# Floating-point sums of weights can differ by this much depending on summation order.
_FLOAT_TOLERANCE = 1e-9
_LEAKS_TYPE = "array<struct<bm25 double, item_id bigint, question_overlap double, answer_overlap double>>"


@dataclass(frozen=True)
class LeakSettings:
    """Settings for candidate retrieval and leak verification.

    Terms are n-grams of ``term_words`` words, and an index entry has at most ``entry_terms`` terms. A passage
    retrieves an entry if it reaches the fraction ``min_score`` of the entry's BM25 score against itself.
    The threshold is lowered if the shortest match required for a leak could score less in that entry.

    An item's word is covered if it is in an n-gram of ``run_words`` words that also occurs in the document.
    The item has leaked if at least ``min_overlap`` of its question or answer is covered, with ``min_words``
    words covered in total (or all, if it has fewer); or if the document contains ``long_run`` consecutive item words.
    """

    term_words: int = 3
    entry_terms: int = 64
    k1: float = 1.2
    b: float = 0.75
    min_score: float = 0.15
    run_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 8
    long_run: int = 13

    def __post_init__(self) -> None:
        if (
            min(self.term_words, self.entry_terms, self.run_words, self.long_run) < 1
            or not 0 < self.min_score <= 1
        ):
            raise ValueError(
                "Sizes must be positive, and min_score above 0 and at most 1"
            )

    @property
    def shared_terms(self) -> int:
        """The segment overlap, in terms, that keeps ``long_run`` words within one segment if they fit in an entry."""
        return min(max(self.long_run - self.term_words, 0), self.entry_terms - 1)


def find_leaks(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add a ``leaks`` column to ``docs`` listing all items leaked anywhere in ``text``, best match first.

    ``items`` has an ``item_id`` and either ``question`` and ``answer``, or a ``text`` whose last sentence
    is treated as the answer. Each leak has ``item_id``, ``bm25`` (1 for a full entry match) and the coverage
    ratios ``question_overlap`` and ``answer_overlap``, which are null for an empty part. Ties are broken
    by ascending id. Case, punctuation and whitespace are ignored.

    Null texts are treated as empty. A document and an item match only if they share a term, so texts shorter
    than one term never match. Duplicate documents get identical results, and items are deduplicated.
    Empty ``items`` gives no leaks. Other columns are preserved, but an existing ``leaks`` column is replaced.
    """
    require_columns(docs, ["text"])
    postings = _build_postings(
        _tokenize_items(items),
        task_count(items, items.count(), _ITEMS_PER_TASK),
        settings,
    )
    passthrough_struct = struct(*columns_except(docs, ["leaks"])).alias("whole")
    result_df = docs.select(
        passthrough_struct, array().cast(_LEAKS_TYPE).alias("leaks")
    )
    index_broadcast = None
    for table in iter_broadcast_parts(
        postings.frame, "item", postings.figures["postings"] or 0, _POSTINGS_PER_PART
    ):
        if index_broadcast is not None:
            result_df = checkpoint_with_stats(result_df, columnar=True).frame
            index_broadcast.destroy()
        index_broadcast = docs.sparkSession.sparkContext.broadcast(
            _build_search_index(table)
        )
        annotated_df = with_text_annotations(
            with_expressions(result_df, text="whole.text"),
            _make_leak_finder(index_broadcast, settings),
            f"found {_LEAKS_TYPE}",
        )
        result_df = annotated_df.selectExpr("whole", "concat(leaks, found) AS leaks")
    sorted_leaks_expr = "sort_array(transform(leaks, leak -> struct(-leak.bm25 AS rank, leak.item_id, leak AS leak))).leak"
    return result_df.selectExpr("whole.*", f"{sorted_leaks_expr} AS leaks")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` detects a leak, preserving all columns."""
    annotated_df = find_leaks(
        docs.selectExpr("struct(*) AS original", "text"), items, settings
    )
    return annotated_df.filter("size(leaks) = 0").select("original.*")


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Return the distinct items with their hashed ``words`` and question word count (``asked``)."""
    if "question" not in items.columns:
        require_columns(items, ["item_id", "text"])
        question = regexp_extract("text", r"(?s)^(.*[.?!]\s(?=\s*\S)|.*)", 1)
        items = items.select("item_id", "text", question.alias("question"))
        items = with_expressions(items, answer="substring(text, length(question) + 1)")
    require_columns(items, ["item_id", "question", "answer"])

    def hash_words(texts: pa.Array) -> tuple:
        words = split_normalised_words(texts)
        return (to_list_array(words.hashes(), words.bounds),)

    parts_df = items.selectExpr("bigint(item_id) AS item_id", "question", "answer")
    for column in ("question", "answer"):
        parts_df = with_text_annotations(
            with_expressions(parts_df, text=column),
            hash_words,
            f"{column} array<bigint>",
        )
    return parts_df.selectExpr(
        "item_id", "concat(question, answer) AS words", "size(question) AS asked"
    ).distinct()


def _build_postings(
    items: DataFrame, num_partitions: int, settings: LeakSettings
) -> Measured:
    """Build the postings for each item. Weights are BM25 term scores, normalised to sum to 1 per entry.

    Coalesces to ``num_partitions``, as the session's partition count is sized for the much larger corpus.
    """

    @arrow_udf("array<bigint>")
    def ngrams_udf(words: pa.Array) -> pa.Array:
        return to_list_array(*word_ngrams(*from_list_array(words), settings.term_words))

    item_terms_df = (
        items.coalesce(num_partitions)
        .filter(F.size("words") >= settings.term_words)
        .withColumn("terms", ngrams_udf("words"))
    )
    overlap = settings.shared_terms
    num_segments_expr = f"greatest(ceil((size(terms) - {overlap}) / {settings.entry_terms - overlap}), 1)"
    keyed_items = checkpoint_with_stats(
        with_expressions(
            item_terms_df,
            item="monotonically_increasing_id()",
            segments=num_segments_expr,
            needed=_min_shared_terms(settings),
        ),
        entries="sum(segments)",
        mean_length=f"sum(size(terms) + (segments - 1) * {overlap}) / sum(segments)",
    )
    num_entries = keyed_items.figures["entries"] or 0
    mean_length = keyed_items.figures["mean_length"] or 1
    start, next_start = (
        f"{segment_expr} * (size(terms) - {overlap}) DIV segments"
        for segment_expr in ("segment", "(segment + 1)")
    )
    exploded_df = with_expressions(
        keyed_items.frame, segment="explode(sequence(0, segments - 1))"
    )
    exploded_df = with_expressions(
        exploded_df,
        term=f"explode(slice(terms, int({start}) + 1, int({next_start} - {start}) + {overlap}))",
    )
    term_freqs_df = aggregate(
        exploded_df, ["item", "segment", "needed", "term"], tf="count(*)"
    )
    doc_freqs = checkpoint_with_stats(
        aggregate(term_freqs_df, ["term"], df="count(*)")
        .filter("df > 1")
        .coalesce(num_partitions)
    )
    k1 = settings.k1
    b = settings.b
    entry_window = "OVER (PARTITION BY item, segment)"
    weighted_df = with_expressions(
        lookup_join(term_freqs_df, doc_freqs, ["term"]),
        df="coalesce(df, 1)",
        length=f"sum(tf) {entry_window}",
    )
    weighted_df = with_expressions(
        weighted_df,
        weight=f"ln(1 + ({num_entries} - df + 0.5D) / (df + 0.5D))"
        f" * tf * {k1 + 1}D / (tf + {k1}D * ({1 - b}D + {b / mean_length}D * length))",
    )
    normalised_df = with_expressions(
        weighted_df, weight=f"weight / sum(weight) {entry_window}"
    )
    # A repeated term is scored once, so each occurrence is only guaranteed to contribute weight / tf.
    normalised_df = with_expressions(
        normalised_df,
        threshold=f"least({settings.min_score}D, needed * min(weight / tf) {entry_window})",
    )
    postings_df = aggregate(
        normalised_df,
        ["item"],
        postings="collect_list(struct(segment, term, weight, threshold))",
    )
    indexed_df = keyed_items.frame.drop("terms", "needed").join(postings_df, "item")
    fields = (f"postings.{name}" for name in ("segment", "term", "weight", "threshold"))
    return checkpoint_with_stats(
        indexed_df.select("*", *fields).drop("postings").coalesce(num_partitions),
        postings="sum(size(words))",
    )


def _min_shared_terms(settings: LeakSettings) -> str:
    """Build SQL for the minimum number of consecutive terms in a match that :func:`_verify_candidates` accepts.

    Matching n-grams may be far apart, so only one is guaranteed to fall in a single passage and segment.
    Unless the shorter of question and answer has enough words by itself, the longer one must contain a match.
    """
    shorter, longer = (
        f"{sql_func}(asked, size(words) - asked)" for sql_func in ("least", "greatest")
    )
    part_length = f"IF({shorter} >= {max(settings.min_words, 1)}, {shorter}, {longer})"
    num_terms = (
        f"least({part_length}, {settings.run_words}) - {settings.term_words - 1}"
    )
    return f"greatest(least({num_terms}, {settings.shared_terms + 1}), 1)"


def _build_search_index(items: pa.Table) -> dict:
    """Build one part of the index as arrays, with each weight divided by its entry's threshold."""
    (terms, term_offsets), entry_offsets = from_list_array(
        items["term"]
    ), lengths_to_offsets(items["segments"].to_numpy())
    entry_ids = (
        entry_offsets[element_row_indices(term_offsets)]
        + from_list_array(items["segment"])[0]
    )
    thresholds = np.empty(entry_offsets[-1])
    thresholds[entry_ids] = from_list_array(items["threshold"])[0]
    maybe_indexed = np.zeros(_FILTER_SLOTS, bool)
    maybe_indexed[terms & (_FILTER_SLOTS - 1)] = True
    return build_inverted_index(
        terms, entry_ids, from_list_array(items["weight"])[0] / thresholds[entry_ids]
    ) | {
        "thresholds": thresholds,
        "maybe_indexed": maybe_indexed,
        "item_of": element_row_indices(entry_offsets),
        "items": items.select(["item_id", "words", "asked"]).combine_chunks(),
    }


def _make_leak_finder(
    index_broadcast: Broadcast, settings: LeakSettings
) -> Callable[[pa.Array], tuple]:
    def find_batch_leaks(texts: pa.Array) -> tuple:
        index = index_broadcast.value
        words = split_normalised_words(texts)
        hashes = words.hashes()
        leaks = [[] for _ in range(len(texts))]
        for text_idx, scores in _retrieve_candidates(
            index, *word_ngrams(hashes, words.bounds, settings.term_words), settings
        ).items():
            leaks[text_idx] = _verify_candidates(
                hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]],
                scores,
                index,
                settings,
            )
        return (leaks,)

    return find_batch_leaks


def _retrieve_candidates(
    index: dict, terms: np.ndarray, offsets: np.ndarray, settings: LeakSettings
) -> dict[int, dict]:
    """Return the candidate items for each text, with their best score across the text's passages."""
    positions = np.flatnonzero(index["maybe_indexed"][terms & (_FILTER_SLOTS - 1)])
    term_ids = find_in_sorted(index["terms"], terms[positions])
    positions = positions[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]

    stride = settings.entry_terms
    threshold = 1 - _FLOAT_TOLERANCE
    passage_offsets = lengths_to_offsets(
        np.maximum((np.diff(offsets) - 1) // stride, 1)
    )
    passage_to_text = element_row_indices(passage_offsets)
    starts = offsets[passage_to_text] + stride * positions_in_row(passage_offsets)
    hit_starts, hit_ends = np.searchsorted(
        positions,
        [starts, np.minimum(starts + 2 * stride, offsets[passage_to_text + 1])],
    )
    # WAND exits immediately if the posting lists' upper bounds allow no pivot. Vectorise that check over all passages.
    cumulative_max_scores = np.append(0, np.cumsum(index["list_max"][term_ids]))
    best_scores = defaultdict(dict)
    for passage in np.flatnonzero(
        cumulative_max_scores[hit_ends] - cumulative_max_scores[hit_starts] >= threshold
    ).tolist():
        for entry, score in search(
            index,
            set(term_ids[hit_starts[passage] : hit_ends[passage]].tolist()),
            threshold,
        ):
            scores = best_scores[passage_to_text[passage]]
            item = index["item_of"][entry]
            scores[item] = max(
                scores.get(item, 0), round(score * index["thresholds"][entry], 9)
            )
    return best_scores


def _verify_candidates(
    doc_words: np.ndarray, scores: dict[int, float], index: dict, settings: LeakSettings
) -> list[dict]:
    def get_ngrams(words: np.ndarray, size: int) -> np.ndarray:
        return word_ngrams(words, lengths_to_offsets([len(words)]), size)[0]

    get_doc_ngrams = cache(lambda size: distinct(get_ngrams(doc_words, size)))

    def get_coverage_mask(words: np.ndarray, size: int) -> np.ndarray:
        """Flag the words in any n-gram shared with the document, with n = min(size, len(words))."""
        size = min(size, len(words))
        if not size:
            return np.zeros(0, bool)
        return (
            np.convolve(
                find_in_sorted(get_doc_ngrams(size), get_ngrams(words, size)) >= 0,
                np.ones(size),
            )
            > 0
        )

    leaks, items = [], index["items"]
    for item, score in scores.items():
        words, question_length = (
            items["words"][item].values.to_numpy(),
            items["asked"][item].as_py(),
        )
        masks = [
            get_coverage_mask(part, settings.run_words)
            for part in np.split(words, [question_length])
        ]
        question_overlap, answer_overlap = (
            mask.mean() if len(mask) else None for mask in masks
        )
        meets_min_overlap = (
            max(question_overlap or 0, answer_overlap or 0) >= settings.min_overlap
        )
        meets_min_words = sum(mask.sum() for mask in masks) >= min(
            settings.min_words, len(words)
        )
        if (meets_min_overlap and meets_min_words) or get_coverage_mask(
            words, settings.long_run
        ).any():
            item_id = items["item_id"][item].as_py()
            leaks.append(
                {
                    "bm25": score,
                    "item_id": item_id,
                    "question_overlap": question_overlap,
                    "answer_overlap": answer_overlap,
                }
            )
    return leaks
