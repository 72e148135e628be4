"""Text normalisation. Everything runs in the JVM except HTML entity decoding, which has no Spark built-in."""

import html
import re
import string
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from reviewmart.functions.values import WHITE_SPACE

# Punctuation preserved during cleaning.
PUNCTUATION = ".!?,;:"

# The second alternative consumes an unclosed "<" and the rest of the text, so a text with many
# "<" characters is not rescanned for each one.
_HTML_TAG_PATTERN = r"<[^>]++>|(<[^>]*+\z)"

# Matches a URL scheme and the first character of the address.
_URL_PATTERN = r"https?://[a-z!$-_]"

# Match a span of clean text, then the unwanted characters after it. One match per span is about twice
# as fast as one per gap between words, and listing ASCII explicitly avoids most Unicode lookups.
_ALLOWED_ASCII_CHARS = f"{string.ascii_letters}{string.digits}_{PUNCTUATION}"
_CLEAN_TEXT_PATTERN = rf"((?: ?+[{_ALLOWED_ASCII_CHARS}]++| ?+[\p{{L}}\p{{N}}]++)*+)[^\p{{L}}\p{{N}}_{PUNCTUATION}]*+"
_NORMALISE_WHITESPACE_PATTERN = (
    rf"((?: ?+[!-~]++| ?+[^{WHITE_SPACE}]++)*+)[{WHITE_SPACE}]*+"
)

_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True)
class TextOptions:
    """Text cleaning steps, in the order they are applied. Whitespace is always normalised.

    ``remove_urls`` strips a URL's scheme and first address character, which is enough to break the link;
    ``whole_urls`` extends that to the whole address. ``stop_words`` defaults to Spark's English list.
    """

    remove_html: bool = True
    remove_urls: bool = True
    whole_urls: bool = False
    lowercase: bool = True
    remove_special_chars: bool = True
    remove_stopwords: bool = False
    stop_words: tuple[str, ...] | None = None
    stem_words: bool = False


def decode_entities(text: Column) -> Column:
    """Decode HTML5 entities once. Only texts that contain an ampersand are sent to Python."""
    decode_udf = arrow_udf(_unescape_html_texts, StringType())
    return coalesce(decode_udf(when(text.contains("&"), text)), text)


def decode_entities_in_list(texts: Column) -> Column:
    """Apply :func:`decode_entities` to each element of an array."""
    decode_udf = arrow_udf(_unescape_html_lists, ArrayType(StringType()))
    return coalesce(decode_udf(when(concat_ws("", texts).contains("&"), texts)), texts)


def normalise(decoded: Column, options: TextOptions) -> Column:
    """Apply the HTML tag, URL, case and character cleaning steps to decoded text. Null becomes an empty string."""
    stripped = (
        regexp_replace(decoded, _HTML_TAG_PATTERN, "$1")
        if options.remove_html
        else decoded
    )
    if options.remove_urls:
        stripped = regexp_replace(
            stripped, _URL_PATTERN + "++" if options.whole_urls else _URL_PATTERN, ""
        )
    # Few texts contain a tag or a URL, and two substring checks are much cheaper than a regex.
    text = when(decoded.contains("<") | decoded.contains("://"), stripped).otherwise(
        decoded
    )
    if options.lowercase:
        text = lower(text)
    pattern = (
        _CLEAN_TEXT_PATTERN
        if options.remove_special_chars
        else _NORMALISE_WHITESPACE_PATTERN
    )
    return coalesce(trim(regexp_replace(text, pattern, "$1 ")), lit(""))


def _unescape_html(text: str | None) -> str | None:
    try:
        return text and html.unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. Truncate to eight, which still exceeds any code point.
        return html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))


def _unescape_html_texts(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(_unescape_html, texts.to_numpy(zero_copy_only=False)),
        texts.type,
        size=len(texts),
    )


def _unescape_html_lists(lists: pa.Array) -> pa.Array:
    return pa.array(
        [
            texts and [_unescape_html(text) for text in texts]
            for texts in lists.to_pylist()
        ],
        lists.type,
    )
