"""Licence detection by TF-IDF cosine similarity to templates, falling back to the nearest ancestor licence file.

Implemented entirely with DataFrame operations. Vectors are sparse, so a passage is compared only with
templates that share a term with it. Passages are deduplicated across files and scored once.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    split,
    transform,
    try_element_at,
    when,
)

from reviewmart.llm.license_texts import PROPRIETARY, TEMPLATES
from reviewmart.operators.checkpoints import Measured, checkpoint_with_stats
from reviewmart.operators.frames import (
    aggregate,
    with_expressions,
    create_report_df,
    require_columns,
)
from reviewmart.operators.joins import lookup_join

# Assigned to a licence file that matches no template. It still blocks inheritance from parent folders.
UNRECOGNISED = "NOASSERTION"

# A passage is considered licence-related if it contains one of these keywords (case-insensitive).
_LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "public domain",
    "under the",
)
_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w-]+(\.[0-9]+)?)?(\.(txt|md|rst|lesser))?$"
)
_LEADING_COMMENT_PATTERN = (
    r"\A(?:\s*+(?:(?s:/\*.*?\*/|<!--.*?-->)|(?:#|//|--|;|%).*+))++"
)
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK_PATTERN = r"[.!?]\s|\|"
_TERM_PATTERN = r"[\p{L}\p{N}]++(?:\.[0-9]++)*+"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``repo``, ``path``, ``license``, ``similarity``, ``origin`` and ``license_path`` per file.

    The leading comment and every paragraph, line and sentence of the full ``text`` are compared with the
    (licence, text) ``templates`` if they contain a licence keyword. Licence files are also compared in full.
    A template that appears verbatim within a line is extracted and compared on its own.
    The best match that reaches ``min_similarity`` is used, with ``origin`` set to 'own'. Any licence takes
    precedence over a bare "all rights reserved". Other files use the licence file in the nearest enclosing
    folder of their repo ('inherited'), or get nulls ('none'). Ties are broken by licence, then by path,
    in ascending order.

    A null text is treated as empty, a null path as being in the root folder, and a null repo as a regular
    repo. Rows with duplicate ids or paths are not merged. Other columns are ignored. Empty input returns
    an empty result.
    """
    require_columns(files, ["doc_id", "repo", "path", "text"])
    path_parts = array_remove(
        array_remove(split(coalesce("path", lit("")), "/"), ""), "."
    )
    with_folders = files.select(
        "doc_id", "repo", "path", lower("text").alias("text"), path_parts.alias("steps")
    ).withColumns(
        {
            "folder": expr("slice(steps, 1, greatest(size(steps) - 1, 0))"),
            "is_license_file": coalesce(
                try_element_at("steps", lit(-1)).rlike(_LICENSE_FILE_PATTERN),
                lit(False),
            ),
        }
    )
    with_passages = with_folders.withColumns(
        {
            "passages": _extract_passages(templates),
            "file": monotonically_increasing_id(),
        }
    )
    parsed_files = checkpoint_with_stats(
        with_passages.drop("text", "steps"), columnar=True
    )

    passages = with_expressions(
        parsed_files.frame.selectExpr("file", "explode(passages) AS text"),
        passage="unhex(md5(text))",
    )
    passage_matches = _match_passages(
        passages.drop("file").distinct(), templates, min_similarity
    )
    file_matches = lookup_join(
        passages.drop("text"), passage_matches, ["passage"], "inner"
    )
    with_best_match = parsed_files.frame.drop("passages").join(
        aggregate(file_matches, ["file"], own=_best_match_sql()), "file", "left"
    )
    fallback_sql = f"IF(is_license_file, '{UNRECOGNISED}', NULL)"
    detected = with_expressions(
        with_best_match,
        license=f"coalesce(own.license, {fallback_sql})",
        similarity="own.similarity",
    ).drop("own")
    return _with_inherited_licenses(
        checkpoint_with_stats(detected, expected_rows=parsed_files.rows).frame
    )


def _extract_passages(templates: Sequence[tuple[str, str]]) -> Column:
    """Extract the distinct passages of ``text`` that contain a licence keyword."""

    def has_license_keyword(text: Column) -> Column:
        return greatest(*(text.contains(keyword) for keyword in _LICENSE_KEYWORDS))

    text = col("text")
    full_text_or_header = when(col("is_license_file"), text).otherwise(
        regexp_extract(text, _LEADING_COMMENT_PATTERN, 0)
    )
    paragraphs, lines = (
        F.filter(split(text, pattern), has_license_keyword)
        for pattern in (_PARAGRAPH_BREAK_PATTERN, "\n")
    )
    blocks = array_union(paragraphs, lines)
    exact_pattern = lit(_exact_match_pattern(templates))
    sentences = flatten(
        transform(blocks, lambda block: split(block, _SENTENCE_BREAK_PATTERN))
    )
    notices = flatten(
        transform(lines, lambda line: regexp_extract_all(line, exact_pattern, 0))
    )
    passages = concat(array(full_text_or_header), blocks, sentences, notices)
    return when(
        has_license_keyword(text),
        array_distinct(F.filter(passages, has_license_keyword)),
    )


def _exact_match_pattern(templates: Sequence[tuple[str, str]]) -> str:
    """Build a regex matching any template's full term sequence, ignoring punctuation and trying the longest first."""
    template_terms = [
        re.findall(r"[^\W_]+(?:\.[0-9]+)*", text.lower()) for _, text in templates
    ]
    alternatives = (
        r"[^\p{L}\p{N}]++".join(map(re.escape, terms))
        for terms in sorted(template_terms, key=len, reverse=True)
    )
    return (
        r"(?<![\p{L}\p{N}])(?:" + "|".join(alternatives) + r")(?![\p{L}\p{N}]|\.[0-9])"
    )


def _term_frequencies(texts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each ``term`` in each text."""
    terms = texts.select(
        *key_cols,
        explode(regexp_extract_all(lower("text"), lit(_TERM_PATTERN), 0)).alias("term"),
    )
    return aggregate(terms, [*key_cols, "term"], tf="1 + ln(count(*))")


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> Measured:
    """Build an inverted index from ``term`` to ``idf`` and ``postings``, its L2-normalised weight per template."""
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    texts = create_report_df(spark, rows, "template int, license string, text string")
    weighted = with_expressions(
        _term_frequencies(texts, ["template", "license"]),
        holders="count(*) OVER (PARTITION BY term)",
    )
    weighted = with_expressions(weighted, idf=_idf(templates, "holders"))
    normalised = with_expressions(
        weighted,
        weight="tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY template))",
    )
    postings_sql = "collect_list(struct(template, license, weight))"
    return checkpoint_with_stats(
        aggregate(normalised, ["term"], idf="max(idf)", postings=postings_sql)
    )


def _idf(templates: Sequence, doc_freq_sql: str) -> str:
    return f"1 + ln({len(templates) + 1} / (1 + {doc_freq_sql}))"


def _match_passages(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> Measured:
    """Return the best ``license`` and ``similarity`` for each passage that matches a template.

    Out-of-vocabulary terms still contribute to the passage's vector norm.
    """
    index = _build_template_index(passages.sparkSession, templates)
    terms = lookup_join(
        _term_frequencies(passages.repartition("passage"), ["passage"]), index, ["term"]
    )
    terms = with_expressions(terms, value=f"tf * coalesce(idf, {_idf(templates, '0')})")
    normalised = with_expressions(
        terms, value="value / sqrt(sum(value * value) OVER (PARTITION BY passage))"
    )
    term_weights = normalised.selectExpr("passage", "value", "inline(postings)")
    similarities = aggregate(
        term_weights,
        ["passage", "template", "license"],
        similarity="round(sum(value * weight), 9)",
    )
    best_matches = aggregate(
        similarities.filter(col("similarity") >= min_similarity),
        ["passage"],
        best=_best_match_sql(),
    )
    return checkpoint_with_stats(best_matches.select("passage", "best.*"))


def _best_match_sql(extra_cols: str = "") -> str:
    """Build SQL selecting the top-ranked row's license, similarity and ``extra_cols``, which also break ties."""
    sort_key = f"license = '{UNRECOGNISED}', license = '{PROPRIETARY}', -similarity, license{extra_cols}"
    return f"min_by(struct(license, similarity{extra_cols}), struct({sort_key}))"


def _with_inherited_licenses(files: DataFrame) -> DataFrame:
    """Fill in missing licences from the nearest ancestor licence file, resolved per folder rather than per file."""
    folder_keys = ["repo", "folder"]
    folder_licenses = checkpoint_with_stats(
        aggregate(
            files.filter("is_license_file"),
            folder_keys,
            above=_best_match_sql(", path"),
        )
    )
    folders = (
        files.filter("license IS NULL").selectExpr("repo", "folder AS below").distinct()
    )
    ancestors = with_expressions(
        folders,
        folder="explode(transform(sequence(0, size(below)), depth -> slice(below, 1, depth)))",
    )
    ancestor_licenses = lookup_join(
        ancestors, folder_licenses, folder_keys, "inner", null_safe=True
    )
    nearest_licenses = checkpoint_with_stats(
        aggregate(
            ancestor_licenses, ["repo", "below"], above="max_by(above, size(folder))"
        )
    )
    joined = lookup_join(
        files,
        nearest_licenses.select("repo", "below AS folder", "above"),
        folder_keys,
        null_safe=True,
    )
    return joined.selectExpr(
        "doc_id",
        "repo",
        "path",
        "coalesce(license, above.license) AS license",
        "IF(license IS NULL, above.similarity, similarity) AS similarity",
        "CASE WHEN license IS NOT NULL THEN 'own' WHEN above IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin",
        "IF(license IS NULL, above.path, path) AS license_path",
    )
