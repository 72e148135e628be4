"""Tests for text cleaning, tokenization, stemming and text features."""

import random
from collections import Counter

import pytest

from reviewmart.functions.stemming import stem
from reviewmart.functions.text import TextOptions
from reviewmart.operators.features import with_id_statistics, with_text_features
from reviewmart.operators.text import clean_text, split_sentences
from reviewmart.queries import features, texts
from reviewmart.schemas import ENTITY_ID_COLUMNS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    select_columns,
    collect_records,
    read_table_records,
)

# Example words from Porter's paper and their expected stems after all five steps.
STEMS = """
caresses:caress ponies:poni ties:ti cats:cat feed:feed agreed:agre plastered:plaster bled:bled motoring:motor sing:sing
conflated:conflat troubled:troubl sized:size hopping:hop tanned:tan falling:fall hissing:hiss fizzed:fizz failing:fail
filing:file happy:happi sky:sky relational:relat conditional:condit rational:ration valenci:valenc digitizer:digit
conformabli:conform radicalli:radic differentli:differ vileli:vile analogousli:analog vietnamization:vietnam
predication:predic operator:oper feudalism:feudal decisiveness:decis hopefulness:hope callousness:callous
formaliti:formal sensitiviti:sensit sensibiliti:sensibl triplicate:triplic formative:form electrical:electr
goodness:good revival:reviv allowance:allow inference:infer airliner:airlin gyroscopic:gyroscop defensible:defens
irritant:irrit replacement:replac adjustment:adjust dependent:depend adoption:adopt homologous:homolog communism:commun
activate:activ effective:effect bowdlerize:bowdler probate:probat rate:rate cease:ceas controll:control roll:roll
generalizations:gener oscillators:oscil
"""


def clean_values(spark, values, **options):
    df = spark.createDataFrame(list(enumerate(values)), "number int, text string")
    return [
        row.text_clean
        for row in sorted(
            clean_text(df, "text", options=TextOptions(**options)).collect()
        )
    ]


@pytest.mark.parametrize("query", [texts.clean_review_text, texts.text_features])
def test_cleaned_text_and_features_match_reference(spark, data_dir, query):
    result = query(spark, data_dir)
    assert_same_rows(
        result,
        select_columns(
            map(
                brute_force.with_text_features, read_table_records(data_dir, "reviews")
            ),
            result.columns,
        ),
    )


def test_light_cleaning(spark, data_dir):
    reviews = read_table_records(data_dir, "reviews")
    expected = [
        {
            "review_id": row["review_id"],
            "text_clean": brute_force.clean(row["text"], light=True),
        }
        for row in reviews
    ]
    assert_same_rows(texts.clean_text_keep_case(spark, data_dir), expected)


def test_item_text_arrays_are_cleaned_elementwise(spark, data_dir):
    expected = [
        {
            "parent_asin": row["parent_asin"],
            "category": row["category"],
            "title_clean": brute_force.clean(row["title"]),
            **{
                f"{column}_clean": [
                    brute_force.clean(text) for text in row[column] or []
                ]
                for column in ("features", "description")
            },
        }
        for row in read_table_records(data_dir, "item_meta")
    ]
    assert_same_rows(texts.clean_item_text(spark, data_dir), expected)


def test_length_filter_is_inclusive_and_logs_dropped_count(spark, data_dir, caplog):
    caplog.set_level("INFO", "reviewmart")
    rows = [
        brute_force.with_text_features(row)
        for row in read_table_records(data_dir, "reviews")
    ]
    expected = [row for row in rows if 10 <= row["text_length"] <= 2000]
    assert_same_rows(
        texts.text_length_filter(spark, data_dir),
        select_columns(expected, ["review_id", "category", "text_length"]),
    )
    assert f"Dropped {len(rows) - len(expected)} of {len(rows)}" in caplog.text


@pytest.mark.parametrize(
    ("side", "query"),
    [("user", features.user_features), ("item", features.item_features)],
)
def test_statistics_per_id(spark, data_dir, side, query):
    key = ENTITY_ID_COLUMNS[side]
    groups = brute_force.group_rows(
        map(brute_force.with_text_features, read_table_records(data_dir, "reviews")),
        key,
    )
    expected = [
        {key: entity_id, **brute_force.id_statistics(rows, side)}
        for entity_id, rows in groups.items()
        if entity_id is not None
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_id_statistics_require_text_features(spark):
    reviews_df = spark.createDataFrame(
        [
            ("u1", "i1", 5.0, "Fine kettle"),
            ("u1", "i2", 4.0, "Good"),
            ("u2", "i1", 3.0, None),
        ],
        "user_id string, parent_asin string, rating double, text string",
    )
    with pytest.raises(ValueError, match="text_length, word_count"):
        with_id_statistics(reviews_df)
    row = (
        with_id_statistics(with_text_features(clean_text(reviews_df, "text")))
        .filter("rating = 5")
        .first()
    )
    assert (
        row.user_rating_mean,
        row.user_word_count_mean,
        row.item_text_length_mean,
    ) == (4.5, 1.5, 5.5)


def test_stop_word_removal_and_stemming(spark, data_dir):
    stop_words = {row["word"] for row in read_table_records(data_dir, "stop_words")}
    expected = []
    for row in read_table_records(data_dir, "reviews"):
        tokens = brute_force.tokenise(row["text"])
        content_tokens = [token for token in tokens if token not in stop_words]
        expected.append(
            {
                "review_id": row["review_id"],
                "text_clean": " ".join(content_tokens),
                "tokens_kept": len(content_tokens),
                "tokens_removed": len(tokens) - len(content_tokens),
                "text_stemmed": " ".join(map(stem, tokens)),
                "token_count": len(tokens),
            }
        )
    for result in (
        texts.remove_stop_words(spark, data_dir),
        texts.stem_review_text(spark, data_dir),
    ):
        assert_same_rows(result, select_columns(expected, result.columns))
    expected_content_stems = [
        {
            "review_id": row["review_id"],
            "text_clean": " ".join(map(stem, row["text_clean"].split())),
        }
        for row in expected
    ]
    assert_same_rows(texts.stem_content_words(spark, data_dir), expected_content_stems)


def test_top_terms(spark, data_dir):
    ignored = {row["word"] for row in read_table_records(data_dir, "stop_words")} | set(
        brute_force.PUNCTUATION
    )
    expected = []
    for category, rows in brute_force.group_rows(
        read_table_records(data_dir, "reviews"), "category"
    ).items():
        review_terms = [
            [
                token
                for token in brute_force.tokenise(row["text"])
                if token not in ignored
            ]
            for row in rows
        ]
        term_counts = Counter(term for terms in review_terms for term in terms)
        review_counts = Counter(term for terms in review_terms for term in set(terms))
        for rank, term in enumerate(
            sorted(term_counts, key=lambda term: (-term_counts[term], term))[:50],
            start=1,
        ):
            expected.append(
                {
                    "category": category,
                    "rank": rank,
                    "term": term,
                    "occurrences": term_counts[term],
                    "review_count": review_counts[term],
                }
            )
    assert_same_rows(texts.category_top_terms(spark, data_dir), expected)


def test_cleaning_matches_reference_on_fuzzed_input(spark):
    # Synthetic malformed text.
    fragments = [
        *"<>&;# aZ_.!-\t\u00a0\u0301\x1cİΣ²😊",
        "  ",
        "amp",
        "&lt;",
        "&#x3e;",
        "http://",
        "https://",
        "&#",
    ]
    rng = random.Random(1)
    values = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5000)
    ]
    assert clean_values(spark, values) == [brute_force.clean(text) for text in values]
    lightly_cleaned = clean_values(
        spark, values, whole_urls=True, lowercase=False, remove_special_chars=False
    )
    assert lightly_cleaned == [brute_force.clean(text, light=True) for text in values]


def test_pathological_input_does_not_fail_or_hang(spark):
    # Synthetic inputs that could cause a regex stack overflow or quadratic matching, or exceed Python's int parsing limit.
    values = [
        "word " * 200_000,
        "<" * 500_000 + " end",
        "a&#" + "9" * 5000 + ";b",
        "&#" + "0" * 5000 + "65;",
    ]
    assert clean_values(spark, values) == [values[0].strip(), "end", "a b", "a"]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, "the cats hop.example x!"),
        ({"remove_html": False}, "b the b cats amp; hop.example x!"),
        ({"remove_urls": False}, "the cats https: shop.example x!"),
        ({"whole_urls": True}, "the cats"),
        ({"lowercase": False}, "The Cats hop.example x!"),
        ({"remove_special_chars": False}, "the cats & hop.example/x!"),
        ({"remove_stopwords": True}, "cats hop . example x !"),
        (
            {"remove_stopwords": True, "lowercase": False, "stop_words": ("cats",)},
            "The hop . example x !",
        ),
        ({"remove_stopwords": True, "stem_words": True}, "cat hop . exampl x !"),
    ],
)
def test_each_cleaning_step_can_be_toggled(spark, options, expected):
    assert clean_values(
        spark, ["<b>The</b> Cats &amp; https://shop.example/x!", None], **options
    ) == [expected, ""]


def test_stemming_matches_original_porter_algorithm():
    expected = dict(pair.split(":") for pair in STEMS.split())
    assert {word: stem(word) for word in expected} == expected
    unchanged = ["is", "Cats", "cafés", "mp3s", "ing", "opinion", "argument"]
    assert [stem(word) for word in unchanged] == unchanged
    stems_without_extensions = {
        "day": "dai",
        "possibly": "possibli",
        "ecology": "ecologi",
        "ies": "i",
        "yes": "ye",
    }
    assert {
        word: stem(word) for word in stems_without_extensions
    } == stems_without_extensions


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "dr. lee paid 19.99, e.g. at 10:30. fine!",
            ["dr. lee paid 19.99 , e.g. at 10:30 .", "fine !"],
        ),
        ("wow!!! really?! yes", ["wow ! ! !", "really ? !", "yes"]),
        (
            "i said no. no. 5 is 1,000 oz. heavy",
            ["i said no .", "no. 5 is 1,000 oz. heavy"],
        ),
        (
            "well... i cannot visit hop.example,sorry.",
            ["well ... i can not visit hop.example , sorry ."],
        ),
        ("", []),
    ],
)
def test_sentence_splitting_preserves_abbreviations_and_numbers(spark, text, expected):
    rows = collect_records(
        split_sentences(spark.createDataFrame([(text,)], "text_clean string"))
    )
    assert rows == [
        {"sentence_no": sentence_no, "sentence": sentence, "tokens": sentence.split()}
        for sentence_no, sentence in enumerate(expected, start=1)
    ]


def test_sentence_splitting_preserves_non_space_characters(spark, data_dir):
    sentences = brute_force.group_rows(
        collect_records(texts.tokenize_review_sentences(spark, data_dir)), "review_id"
    )
    for review in read_table_records(data_dir, "reviews"):
        sorted_sentences = sorted(
            sentences[review["review_id"]], key=lambda row: row["sentence_no"]
        )
        joined_tokens = "".join(
            token for row in sorted_sentences for token in row["tokens"]
        )
        assert joined_tokens == brute_force.clean(review["text"]).replace(" ", "")
