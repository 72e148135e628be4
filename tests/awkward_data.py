"""A small synthetic test dataset with skewed keys and a wide range of edge-case values."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from reviewmart.schemas import META_FIELDS, REVIEW_FIELDS

CATEGORIES = [
    "Tools",
    "Toys & Games",
    "_Hidden",
    "Née/Größe",
    "it's [odd]*",
    "tools",
    "Solo",
]

# Synthetic texts, several of them intentionally malformed.
TEXTS = [
    None,
    "",
    " \t\u00a0\u3000\x1f\x85",
    "\u200b",
    "short",
    "exactly 10",
    "nine char",
    "<p>Fine <b>bold</b> claims</p> &lt;i&gt;twice&lt;/i&gt; &amp;amp; more",
    "&copy 2020 &madeup; &#x1F44D; &#150; &notit; &#0; &#xD800; R&D &frac12;",
    "See https://shop.example/a?b=1 or http://X.example and HTTP://loud.example https:// ok",
    "a < b and c > d, <> stays <unclosed",
    "İstanbul ΟΔΟΣ Straße ﬁne ＯＫ！ cafe\u0301 ठीक है ٣² 𝔘nicode",
    "WOW!!! Really?? Yes... it costs 19.99, e.g. at 10:30; model_x_2",
    "😊😊😊😊😊😊😊😊😊😊😊😊",
    "line one\r\nline two\u2028line  three   ",
    "the ponies were running and it is a conditional day",
    "x" * 2000,
    "y " * 1000 + "z",
]
TIMESTAMPS = [
    None,
    0,
    -1,
    -86_401,
    1_600_000_000_000,
    9_223_372_036,
    9_223_372_037,
    -9_223_372_036,
    -(2**63),
    2**63 - 1,
]
RATINGS = [None, math.nan, 0.0, -1.0, 6.0, 3.5, 1.0, 5.0]
IDS = [None, "", " ", "u1 ", "U1", "007", "7", "é", "\uffff", "😊", "it's"]
LABELS = [None, "", "Unknown", "unknown", "Tools", "Tools ", "Ärzte"]
NUMBER_TEXTS = [
    None,
    "",
    " 4.0",
    "+4.0",
    "4.0e0",
    "4.",
    ".5e1",
    "4,0",
    "NaN",
    "inf",
    "1e999",
    "4d",
    "0x4",
    "\t4",
    "4\n",
    "٤",
    ".",
]

# Synthetic lines that are not exactly one JSON object, or contain a value of the wrong type.
BROKEN_LINES = [
    '{"user_id": "cut off',
    "[1, 2]",
    '[{"user_id": "a"}]',
    "null",
    '{"user_id": "a"} trailing',
    '{"user_id": "a"}{"user_id": "b"}',
    '{"user_id": "a"},{"user_id": "b"}',
    '{"user_id": "a"}]',
    "{'user_id': 'a'}",
    '{"user_id": 5}',
    '{"text": {"nested": 1}}',
    '{"rating": "5"}',
    '{"rating": NaN}',
    '{"rating": true}',
    '{"timestamp": 1.5}',
    '{"timestamp": 99999999999999999999}',
    '{"verified_purchase": 1}',
]
VALID_EDGE_CASE_LINES = [
    "{}",
    "",
    " \t",
    ' {"rating": 5, "Rating": "other key", "extra": {"user_id": 1}} ',
    '{"user_id": "first", "user_id": "last", "text": "\\u00e9\\n\\ud83d\\ude0a", "rating": 4.5e0}',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all standard tables, skewed towards one item, one user, one timestamp and one duplicate row."""
    rng = random.Random(seed)

    def sample_or_default(
        edge_cases: list, default: object, probability: float = 0.12
    ) -> object:
        return rng.choice(edge_cases) if rng.random() < probability else default

    def make_review() -> dict:
        return {
            "category": rng.choice(CATEGORIES[:1] * 5 + CATEGORIES[:-1]),
            "user_id": sample_or_default(
                IDS,
                sample_or_default(["busy"], f"u{int(rng.triangular(0, 130, 0))}", 0.2),
                0.06,
            ),
            "parent_asin": sample_or_default(
                IDS,
                sample_or_default(["hit"], f"i{int(rng.triangular(0, 70, 0))}", 0.33),
                0.06,
            ),
            "rating": sample_or_default(RATINGS, float(rng.randint(1, 5))),
            "title": sample_or_default(TEXTS, "A Title!", 0.3),
            "text": sample_or_default(TEXTS, "Plain words, " * rng.randint(1, 9), 0.3),
            "timestamp": sample_or_default(
                TIMESTAMPS,
                sample_or_default(
                    [1_680_000_000], rng.randint(1_600_000_000, 1_704_500_000), 0.33
                ),
                0.06,
            ),
            "verified_purchase": rng.choice([True, False, None]),
        }

    def make_listing() -> dict:
        return {
            "category": rng.choice(CATEGORIES[:-1]),
            "parent_asin": sample_or_default(IDS, f"i{rng.randrange(80)}"),
            "main_category": rng.choice(LABELS),
            "title": rng.choice(TEXTS),
            "average_rating": sample_or_default([None], rng.randint(10, 50) / 10),
            "rating_number": sample_or_default([None, 0], rng.randint(1, 999)),
            "features": sample_or_default(
                [None, [], [None], ["<b", "split> &amp;"]], rng.sample(TEXTS, 2), 0.4
            ),
            "description": sample_or_default([None, []], ["Plain."], 0.4),
        }

    def make_core_interaction() -> dict:
        row = make_review()
        category = rng.choice(CATEGORIES[1:5])
        timestamp = sample_or_default(
            [" 12 ", "+007", "-5", str(2**63 - 1)], str(rng.randrange(10**9))
        )
        return {
            "category": category,
            "split": sample_or_default(
                ["Train", "extra"], rng.choice(["train", "valid", "test"])
            ),
            "user_id": row["user_id"],
            "parent_asin": row["parent_asin"],
            "rating": sample_or_default(NUMBER_TEXTS, "5.0", 0.3),
            "timestamp": (
                sample_or_default([*NUMBER_TEXTS, str(2**63)], timestamp)
                if category == CATEGORIES[1]
                else timestamp
            ),
        }

    reviews = (
        [make_review() for _ in range(1500)]
        + [make_review()] * 300
        + [{"category": "Solo"}]
    )
    rng.shuffle(reviews)
    listings = [make_listing() for _ in range(110)] + [
        {**make_listing(), "parent_asin": "i3"}
    ] * 3
    start = datetime(2024, 1, 1, tzinfo=UTC)
    messages = [
        {
            **make_review(),
            "feed_id": feed_id,
            "received_at": start + timedelta(hours=feed_id // 6),
        }
        for feed_id in range(500)
    ]
    for message in messages[::4]:
        message["user_id"] = f"new{rng.randrange(15)}"
        message["timestamp"] = int(message["received_at"].timestamp()) - rng.choice(
            [0, 86_400, 86_401]
        )
    feed = messages + rng.choices(messages, k=40) + messages[:1] * 250
    rng.shuffle(feed)

    return {
        "reviews": [
            {**row, "review_id": review_id}
            for row, review_id in zip(
                reviews, rng.sample(range(-50, 5000), len(reviews))
            )
        ],
        "item_meta": listings,
        "core_interactions": [make_core_interaction() for _ in range(400)]
        + [make_core_interaction()] * 200,
        "source_lines": _build_source_lines(reviews, listings),
        "review_feed": feed,
        "category_config": [
            {"category": name, "core_selected": name != "_Hidden"}
            for name in [*CATEGORIES[:5], "Solo", "Absent"]
        ],
        "cache_files": [
            {
                "file_name": "Tools_reviews.parquet",
                "modified_at": datetime(2024, 1, 31, tzinfo=UTC),
            },
            {
                "file_name": "Tools_meta.parquet",
                "modified_at": datetime(2024, 1, 31, microsecond=1, tzinfo=UTC),
            },
            {"file_name": "Toys & Games_reviews.parquet", "modified_at": start},
            {
                "file_name": "Absent_meta.parquet",
                "modified_at": datetime(2024, 3, 1, tzinfo=UTC),
            },
        ],
        "stop_words": [
            {"word": word} for word in ["a", "and", "is", "it", "the", "it's"]
        ],
    }


def _build_source_lines(reviews: list[dict], listings: list[dict]) -> list[dict]:
    lines = [
        ("notes.txt", "not data"),
        ("raw_review_.jsonl", "{}"),
        ("raw_review_Blank.jsonl", " "),
        ("raw_meta_Tools.txt", "{}"),
    ]
    for prefix, rows, fields in (
        ("raw_review_", reviews, REVIEW_FIELDS),
        ("raw_meta_", listings, META_FIELDS),
    ):
        for row in rows:
            values = {
                name: row[name]
                for name in fields
                if name in row and row[name] == row[name]
            }
            lines.append((f"{prefix}{row['category']}.jsonl", json.dumps(values)))
    lines += [("raw_review_Tools.jsonl", line) for line in VALID_EDGE_CASE_LINES]
    lines += [("raw_review_Toys & Games.jsonl", line) for line in BROKEN_LINES]
    lines += [
        ("raw_meta_it's [odd]*.jsonl", line)
        for line in ('{"features": [1]}', '{"features": "text"}')
    ]
    return [
        {"line_id": line_id, "file_name": name, "line": line}
        for line_id, (name, line) in enumerate(lines, start=1)
    ]
