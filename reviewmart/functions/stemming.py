"""Porter stemmer, based on M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980."""

import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType

# Suffixes and their replacements, from steps 1a, 2, 3 and 4 of the paper.
_PLURAL_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_RESIDUAL_SUFFIXES = {
    **dict.fromkeys(
        "al ance ence er ic able ible ant ement ment ent ou ism ate iti ous ive ize".split(),
        "",
    ),
    "ion": "",
}

_STEMMABLE = re.compile("[a-z]{3,}")


def stems(token_list: Column | str) -> Column:
    """Replace each token in an array with its stem. Each distinct word is stemmed once per batch."""
    return arrow_udf(_stem_lists, ArrayType(StringType()))(token_list)


def stem(word: str) -> str:
    """Return the stem of a word of three or more letters a to z. Other tokens are returned unchanged."""
    if not _STEMMABLE.fullmatch(word):
        return word
    word = _strip_participle_suffix(_replace_suffix(word, _PLURAL_SUFFIXES, 0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(
        _replace_suffix(word, _DOUBLE_SUFFIXES, 1), _DERIVATIONAL_SUFFIXES, 1
    )
    if not word.endswith("ion") or word.endswith(("sion", "tion")):
        word = _replace_suffix(word, _RESIDUAL_SUFFIXES, 2)
    word = _replace_suffix(word, {"e": ""}, 2 if _ends_with_cvc(word[:-1]) else 1)
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _stem_lists(lists: pa.Array) -> pa.Array:
    words = lists.values.dictionary_encode()
    stemmed = pa.array(
        [stem(word) for word in words.dictionary.to_pylist()], words.dictionary.type
    )
    return pa.ListArray.from_arrays(lists.offsets, stemmed.take(words.indices))


def _consonant_vowel_pattern(word: str) -> str:
    """Map each letter to "c" (consonant) or "v" (vowel). A "y" after a consonant counts as a vowel."""
    pattern = []
    for letter in word:
        pattern.append(
            "v"
            if letter in "aeiou" or (letter == "y" and pattern[-1:] == ["c"])
            else "c"
        )
    return "".join(pattern)


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _ends_with_cvc(word: str) -> bool:
    return _consonant_vowel_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _replace_suffix(
    word: str, replacements: Mapping[str, str], min_measure: int
) -> str:
    """Replace the longest matching suffix if the remaining stem has a Porter measure of at least ``min_measure``."""
    suffix = max(filter(word.endswith, replacements), key=len, default="")
    base = word.removesuffix(suffix)
    return (
        base + replacements[suffix]
        if suffix and _measure(base) >= min_measure
        else word
    )


def _strip_participle_suffix(word: str) -> str:
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, 1)
    base = word.removesuffix("ed" if word.endswith("ed") else "ing")
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base[-2:] == base[-1] * 2 and _consonant_vowel_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    needs_final_e = base.endswith(("at", "bl", "iz")) or (
        _measure(base) == 1 and _ends_with_cvc(base)
    )
    return base + "e" if needs_final_e else base
