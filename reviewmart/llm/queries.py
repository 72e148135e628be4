"""Predefined queries over a directory of corpus tables, each stored as ``<name>.parquet``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label). Each query takes
``(spark, data_dir)`` and applies one operator to a whole table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from reviewmart.llm.bpe import ByteLevelBpe, round_trip
from reviewmart.llm.decontamination import find_leaks
from reviewmart.llm.embedding_dedup import find_near_duplicate_vectors
from reviewmart.llm.identifiers import PII_KINDS
from reviewmart.llm.language_id import identify_languages, train_language_models
from reviewmart.llm.lm_scoring import cross_entropy_difference
from reviewmart.llm.minhash import MinHashSettings, near_duplicates
from reviewmart.llm.pii import find_personal_data
from reviewmart.llm.toxicity import score_toxicity, train_toxicity_model
from reviewmart.operators.checkpoints import checkpoint_with_stats
from reviewmart.operators.frames import aggregate, with_expressions
from reviewmart.operators.joins import lookup_join
from reviewmart.sources.tables import repartition_if_small, table_location

# DuckDB equivalent of near_duplicate_documents that compares all pairs sharing a shingle.
NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, IF(len(words) < 2, words, list_distinct(
        list_transform(list_zip(words[:-2], words[2:]), lambda pair: pair[1] || ' ' || pair[2])
    )) AS shingles
    FROM worded
), members AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id AS one, other.doc_id AS other
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n, other.n
    HAVING 100 * count(*) >= 80 * (one.n + other.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sets USING (doc_id)
GROUP BY doc_id
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir`` using its stored schema."""
    return table_location(spark, data_dir, name).read()


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if its files are too small to use all cores."""
    location = table_location(spark, data_dir, "documents")
    return repartition_if_small(location.read(), location)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule-matched PII spans, plus all spans including discovered ones."""

    def format_spans_sql(spans_column: str) -> str:
        return f"array_join(transform({spans_column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    annotated_docs = find_personal_data(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return with_expressions(
        annotated_docs, ruled="filter(spans, span -> span.by_rule)"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(ruled, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({format_spans_sql('ruled')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        "bigint(size(spans) - size(ruled)) AS n_discovered",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the digests of its token IDs and decoded text."""
    return round_trip(
        read_documents(spark, data_dir), ByteLevelBpe.from_file()
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.8 on word bigrams."""
    return near_duplicates(
        read_documents(spark, data_dir), MinHashSettings(shingle_words=2)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and its prediction at a threshold of 0.3.

    A quarter of the documents is held out of training. Among the remaining labels, the toxic ones
    identify the positive examples, and their proportion is the class prior.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = _in_fold(2, of=4)
    train_labels = (
        read_corpus_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .dropna()
        .filter(~held_out)
    )
    doc_labels = checkpoint_with_stats(
        aggregate(train_labels, ["doc_id"], toxic="max(toxic)"), {"toxic": "toxic = 1"}
    )
    toxic_docs = lookup_join(docs, doc_labels.part("toxic"), ["doc_id"], "semi")
    model = train_toxicity_model(
        toxic_docs,
        docs.filter(~held_out),
        prior=doc_labels.part("toxic").rows / max(doc_labels.rows, 1),
    )
    predicted = (col("score") >= 0.3).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", predicted.alias("predicted")
    )


def quality_likeness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cross-entropy difference, using documents labelled high quality as the target."""
    quality_labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .selectExpr("doc_id", "true AS good")
    )
    docs = lookup_join(
        read_documents(spark, data_dir).select("doc_id", "text"),
        checkpoint_with_stats(quality_labels.distinct()),
        ["doc_id"],
    )
    return cross_entropy_difference(docs, col("good"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents is held out of training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_models(docs.filter(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count, and best match with its overlaps."""
    docs = read_documents(spark, data_dir)
    benchmark_items = read_corpus_table(spark, data_dir, "benchmark")
    annotated_docs = find_leaks(
        docs.select("doc_id", "text"), benchmark_items.select("item_id", "text")
    )
    leak_summary = with_expressions(
        annotated_docs,
        contaminated="size(leaks) > 0",
        n_items="bigint(size(leaks))",
        best="get(leaks, 0)",
    )
    return leak_summary.select("doc_id", "contaminated", "n_items", "best.*")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate edges and cluster within its label, using a cosine threshold of 0.93."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``of`` equals ``fold``. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")
