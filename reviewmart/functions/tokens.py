"""Split cleaned text into tokens, terms and sentences."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    split,
)

from reviewmart.functions.text import PUNCTUATION

# English abbreviations whose full stop does not end a sentence.
ABBREVIATIONS = (
    "approx apr aug ave blvd co corp dec dept dr esp etc feb fl ft inc incl jan jr jul jun lb lbs ltd "
    "misc mr mrs ms mt nov oct oz pcs pkg prof qt qty sep sept sq sr st tbsp tsp vol vs"
).split()

# Ordinary words that are abbreviations only before a number, as in "no. 5".
NUMBER_LABELS = "fig no nos p pp".split()

_ABBREVIATION_PATTERN = (
    rf"(?i:{'|'.join(ABBREVIATIONS)})\.(?!\.)"
    rf"|(?i:{'|'.join(NUMBER_LABELS)})\.(?= ?\p{{N}})"
    r"|(?:\p{L}\.){2,}+"
)
# Matches the first part of a contraction: "cannot" splits into "can" and "not", "gonna" into "gon" and "na".
_CONTRACTION_PATTERN = (
    r"(?i:can(?=not\b)|gim(?=me\b)|gon(?=na\b)|got(?=ta\b)|lem(?=me\b)|wan(?=na\b))"
)
# A word may contain internal full stops (19.99, shop.example), and "," or ":" between digits.
_WORD_PATTERN = (
    rf"[^ {PUNCTUATION}]++(?:(?:\.|(?<=\p{{N}})[,:](?=\p{{N}}))[^ {PUNCTUATION}]++)*+"
)
# Fast path: most words are not followed by ".", "," or ":", so matching them first skips the abbreviation list.
_PLAIN_WORD_PATTERN = rf"[^ {PUNCTUATION}]++(?![.,:])"
_ENGLISH_TOKEN_PATTERN = rf"(?! )(?:{_CONTRACTION_PATTERN}|{_PLAIN_WORD_PATTERN}|{_ABBREVIATION_PATTERN}|{_WORD_PATTERN}|\.{{2,}}+|[{PUNCTUATION}])"
# In space-joined tokens, matches the space after the last of a run of sentence terminators.
_SENTENCE_BREAK_PATTERN = r" (?<= [.!?] )(?![.!?])"


def tokens(cleaned_text: Column | str) -> Column:
    """Split text on spaces and punctuation, keeping each punctuation mark as a separate token."""
    return regexp_extract_all(
        cleaned_text, lit(f"[^ {PUNCTUATION}]++|[{PUNCTUATION}]"), 0
    )


def terms(cleaned_text: Column | str) -> Column:
    """Return the :func:`tokens` that are not punctuation."""
    return regexp_extract_all(cleaned_text, lit(f"[^ {PUNCTUATION}]++"), 0)


def remove_words(
    token_list: Column | str, words: Collection[str], ignore_case: bool = False
) -> Column:
    """Remove ``words`` from a token array, preserving the order and duplicates of the remaining tokens."""
    return F.filter(
        token_list,
        lambda token: ~(lower(token) if ignore_case else token).isin(list(words)),
    )


def sentences(cleaned_text: Column | str) -> Column:
    """Split English text into sentences, each with its tokens joined by single spaces.

    Abbreviations, decimal numbers, times, host names and ellipses are one token each, so a
    sentence ends only at a standalone ".", "!" or "?" token.
    """
    joined_tokens = array_join(
        regexp_extract_all(cleaned_text, lit(_ENGLISH_TOKEN_PATTERN), 0), " "
    )
    return array_remove(split(joined_tokens, _SENTENCE_BREAK_PATTERN), "")
