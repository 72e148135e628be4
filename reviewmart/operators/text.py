"""Text column cleaning and term frequencies over the cleaned text."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, expr, posexplode, sort_array, transform
from pyspark.sql.types import ArrayType

from reviewmart.functions.stemming import stems
from reviewmart.functions.text import (
    TextOptions,
    decode_entities,
    decode_entities_in_list,
    normalise,
)
from reviewmart.functions.tokens import sentences, terms, tokens, remove_words
from reviewmart.operators.frames import (
    aggregate,
    prevent_recomputation,
    with_expressions,
    top_per_group,
)


def clean_text(
    df: DataFrame, *columns: str, options: TextOptions = TextOptions()
) -> DataFrame:
    """Add ``<column>_clean`` for each given string or string array column.

    Results are never null. Arrays are cleaned element-wise and keep their length and order.
    """
    array_columns = {
        name for name in columns if isinstance(df.schema[name].dataType, ArrayType)
    }
    if array_columns and options.stem_words:
        raise ValueError(
            f"Stemming needs plain texts; explode {', '.join(sorted(array_columns))} first"
        )

    decoded, cleaned = {}, {}
    for name in columns:
        output_column = f"{name}_clean"
        decode = decode_entities_in_list if name in array_columns else decode_entities
        decoded[output_column] = (
            decode(expr(name)) if options.remove_html else expr(name)
        )
        if name in array_columns:
            result = transform(
                expr(f"coalesce({output_column}, array())"),
                lambda text: _normalize_text(text, options),
            )
        else:
            result = _normalize_text(expr(output_column), options)
        cleaned[output_column] = prevent_recomputation(result)
    return df.withColumns(decoded).withColumns(cleaned)


def split_sentences(df: DataFrame, column: str = "text_clean") -> DataFrame:
    """Explode cleaned text into one row per sentence: ``sentence_no`` (1-based), ``sentence`` and ``tokens``."""
    other_columns = [name for name in df.columns if name != column]
    exploded_df = df.select(
        *other_columns, posexplode(sentences(column)).alias("sentence_no", "sentence")
    )
    return with_expressions(
        exploded_df, sentence_no="sentence_no + 1", tokens="split(sentence, ' ')"
    )


def top_terms(
    cleaned_df: DataFrame, stop_words: DataFrame, top_n: int = 50
) -> DataFrame:
    """Return the ``top_n`` most frequent terms in ``text_clean`` per category, excluding ``stop_words.word``.

    Sorting each review's terms identifies the first occurrence of each, so term and document frequency
    are both simple sums that are partially aggregated to one row per term before the shuffle.
    """
    occurrences = (
        cleaned_df.select(
            "category",
            prevent_recomputation(sort_array(terms("text_clean"))).alias("terms"),
        )
        .selectExpr("*", "posexplode(terms) AS (place, term)")
        .selectExpr(
            "category", "term", "NOT (term <=> get(terms, place - 1)) AS first_use"
        )
    )
    counts = aggregate(
        occurrences,
        ["category", "term"],
        occurrences="count(*)",
        review_count="count_if(first_use)",
    )
    filtered_df = counts.join(stop_words.selectExpr("word AS term"), "term", "anti")
    ranked_df = top_per_group(
        filtered_df, ["category"], "occurrences DESC, term", top_n
    )
    return ranked_df.select("category", "rank", "term", "occurrences", "review_count")


def _normalize_text(decoded: Column, options: TextOptions) -> Column:
    text = normalise(decoded, options)
    if not (options.remove_stopwords or options.stem_words):
        return text
    words = tokens(text)
    if options.remove_stopwords:
        words = remove_words(
            words, _resolve_stop_words(options), ignore_case=not options.lowercase
        )
    return array_join(stems(words) if options.stem_words else words, " ")


def _resolve_stop_words(options: TextOptions) -> list[str]:
    if options.stop_words is not None:
        return list(options.stop_words)
    return StopWordsRemover.loadDefaultStopWords("english")
