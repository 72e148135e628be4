"""Text cleaning, tokenization and feature extraction for reviews and item metadata."""

from pyspark.sql import DataFrame, SparkSession

from reviewmart.functions.stemming import stems
from reviewmart.functions.text import TextOptions
from reviewmart.functions.tokens import tokens, remove_words
from reviewmart.operators.cleaning import filter_text_length
from reviewmart.operators.features import with_text_features
from reviewmart.operators.text import clean_text, split_sentences, top_terms
from reviewmart.sources.tables import (
    read_for_text_processing,
    read_table,
    stop_word_list,
)


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase text and titles, strip markup, URL prefixes and special characters, and normalise whitespace."""
    return _read_cleaned_reviews(spark, data_dir, "text", "title").select(
        "review_id", "text_clean", "title_clean"
    )


def clean_text_keep_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup and URLs from review text, preserving case, symbols and emoji for case-sensitive models."""
    options = TextOptions(whole_urls=True, lowercase=False, remove_special_chars=False)
    return clean_text(
        read_for_text_processing(spark, data_dir), "text", options=options
    ).select("review_id", "text_clean")


def clean_item_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the title, features and description of each item metadata record."""
    metadata_df = read_for_text_processing(spark, data_dir, "item_meta")
    cleaned_df = clean_text(metadata_df, "title", "features", "description")
    return cleaned_df.select(
        "parent_asin", "category", "title_clean", "features_clean", "description_clean"
    )


def tokenize_review_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sentence of cleaned text, with its tokens. Abbreviations and numbers are not split."""
    return split_sentences(
        _read_cleaned_reviews(spark, data_dir, "text").select("review_id", "text_clean")
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from cleaned review text and count the tokens kept and removed."""
    tokenized_df = _read_cleaned_reviews(spark, data_dir, "text").select(
        "review_id", tokens("text_clean").alias("tokens")
    )
    return tokenized_df.withColumn(
        "kept", remove_words("tokens", stop_word_list(spark, data_dir))
    ).selectExpr(
        "review_id",
        "array_join(kept, ' ') AS text_clean",
        "size(kept) AS tokens_kept",
        "size(tokens) - size(kept) AS tokens_removed",
    )


def stem_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize cleaned review text and apply Porter stemming."""
    stemmed_df = _read_cleaned_reviews(spark, data_dir, "text").select(
        "review_id", stems(tokens("text_clean")).alias("stems")
    )
    return stemmed_df.selectExpr(
        "review_id",
        "array_join(stems, ' ') AS text_stemmed",
        "size(stems) AS token_count",
    )


def stem_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all text cleaning steps, including stop word removal and stemming."""
    options = TextOptions(
        remove_stopwords=True,
        stop_words=tuple(stop_word_list(spark, data_dir)),
        stem_words=True,
    )
    return clean_text(
        read_for_text_processing(spark, data_dir), "text", options=options
    ).select("review_id", "text_clean")


def category_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent terms per category, excluding stop words."""
    return top_terms(
        _read_cleaned_reviews(spark, data_dir, "text"),
        read_table(spark, data_dir, "stop_words"),
    )


def text_length_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep reviews whose cleaned text is 10 to 2,000 characters long."""
    features_df = with_text_features(_read_cleaned_reviews(spark, data_dir, "text"))
    return filter_text_length(
        features_df.select("review_id", "category", "text_length")
    )


def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length, word count, punctuation and capitalisation features from review text and titles."""
    return with_text_features(
        _read_cleaned_reviews(spark, data_dir, "text", "title")
    ).select(
        "review_id",
        "text_length",
        "word_count",
        "exclamation_count",
        "question_count",
        "caps_ratio",
        "title_length",
        "title_word_count",
    )


def _read_cleaned_reviews(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return clean_text(read_for_text_processing(spark, data_dir), *columns)
