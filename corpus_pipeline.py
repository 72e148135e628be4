"""Pipeline that converts raw documents to token ids for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes
the full output of the previous stage. All stages but the last preserve the columns of ``docs``, including extra
ones. Every stage handles texts of any length without truncation, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from reviewmart.llm.bpe import ByteLevelBpe, round_trip
from reviewmart.llm.decontamination import drop_contaminated
from reviewmart.llm.language_id import filter_known_languages, train_language_models
from reviewmart.llm.minhash import drop_near_duplicates
from reviewmart.llm.pii import redact_personal_data
from reviewmart.llm.queries import read_corpus_table, read_documents
from reviewmart.sources.files import new_temp_location


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language models on the labelled documents, and drop texts that match none of the languages.

    Null texts and texts without letters are dropped. Rows with a null label are excluded from training
    but still filtered. Duplicate rows are either all kept or all dropped.
    """
    return filter_known_languages(docs, train_language_models(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by five-word shingle similarity (threshold 0.8) and keep the smallest id per cluster.

    Duplicate rows are kept once. Documents without words or without an id are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item of the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark").select("item_id", "text")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and recompute ``n_chars``. No rows are dropped."""
    redacted_df = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, decoded ``text`` and ``n_tokens`` per row. Null text is treated as empty."""
    return round_trip(docs, ByteLevelBpe.from_file()).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet under ``spark.checkpoint.dir``."""
    docs = read_documents(spark, sf_dir)
    checkpoint_dir = new_temp_location(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        (checkpoint_dir / name).write(result_df)
        docs = (checkpoint_dir / name).read(result_df.schema)
    return docs
