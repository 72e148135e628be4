"""Brute-force reference implementations over lists of dicts, for logic that SQL cannot express."""

import html
import json
import math
import re
import statistics
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import cache
from itertools import count

from reviewmart.schemas import FIELDS, ENTITY_ID_COLUMNS
from tests.support import read_table_records

PUNCTUATION = ".!?,;:"


def clean(text: str | None, light: bool = False) -> str:
    """Apply standard text cleaning, or light cleaning, which preserves case and symbols and removes entire URLs."""
    plain_text = re.sub("<[^>]+>", "", html.unescape(text or ""))
    if light:
        return " ".join(re.sub("https?://[a-z!$-_]+", "", plain_text).split())
    lowercased = re.sub("https?://[a-z!$-_]", "", plain_text).lower()
    return " ".join(
        "".join(
            char if char.isalnum() or char in f"_{PUNCTUATION}" else " "
            for char in lowercased
        ).split()
    )


def tokenise(text: str | None) -> list[str]:
    return "".join(
        f" {char} " if char in PUNCTUATION else char for char in clean(text)
    ).split()


def group_rows(rows: Iterable[dict], column: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def has_rating(row: dict) -> bool:
    return row["rating"] is not None and not math.isnan(row["rating"])


def with_text_features(row: dict) -> dict:
    raw = row["text"] or ""
    text = clean(row["text"])
    title = clean(row["title"])
    return {
        **row,
        "text_clean": text,
        "title_clean": title,
        "text_length": len(text),
        "word_count": len(text.split()),
        "exclamation_count": raw.count("!"),
        "question_count": raw.count("?"),
        "caps_ratio": sum("A" <= char <= "Z" for char in raw) / max(len(raw), 1),
        "title_length": len(title),
        "title_word_count": len(title.split()),
    }


def with_time_features(row: dict) -> dict:
    has_valid_timestamp = (
        row["timestamp"] is not None and abs(row["timestamp"]) <= 9_223_372_036
    )
    event_time = (
        datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=row["timestamp"])
        if has_valid_timestamp
        else None
    )
    return {
        **row,
        "datetime": event_time,
        **{
            name: event_time and getattr(event_time, name)
            for name in ("year", "month", "hour")
        },
        "day_of_week": event_time and event_time.weekday(),
        "is_weekend": int(has_valid_timestamp and event_time.weekday() >= 5),
    }


def id_statistics(rows: Sequence[dict], entity: str) -> dict:
    """Compute the nine aggregate statistics for a single user or item."""
    ratings = [row["rating"] for row in rows if has_rating(row)]
    samples = {
        "rating": ratings,
        **{name: [row[name] for row in rows] for name in ("text_length", "word_count")},
    }
    stats = {
        "rating_min": min(ratings, default=None),
        "rating_max": max(ratings, default=None),
    }
    for name, values in samples.items():
        stats[f"{name}_mean"] = statistics.fmean(values) if values else None
        stats[f"{name}_std"] = statistics.stdev(values) if len(values) > 1 else None
    rounded = {
        name: value and float(round(Decimal(repr(value)), 3))
        for name, value in stats.items()
    }
    return {
        f"{entity}_{name}": value
        for name, value in {"rating_count": len(ratings), **rounded}.items()
    }


def prune_kcore(
    rows: list[dict], min_counts: tuple[int, int] = (5, 5), iterations: int | None = 10
) -> tuple[list[dict], dict[int, int]]:
    """Return the rows retained by k-core filtering and the step at which each other review was dropped."""
    dropped, step = {}, 0
    for _ in range(iterations) if iterations else count():
        previous_count = len(rows)
        for key, min_count in zip(ENTITY_ID_COLUMNS.values(), min_counts):
            step += 1
            counts = Counter(row[key] for row in rows if row[key] is not None)
            dropped |= {
                row["review_id"]: step for row in rows if counts[row[key]] < min_count
            }
            rows = [row for row in rows if row["review_id"] not in dropped]
        if len(rows) == previous_count:
            break
    return rows, dropped


def filter_reviews(reviews: list[dict]) -> tuple[list[dict], dict[int, str]]:
    """Return the reviews that pass preprocessing and the rejection reason for each dropped review."""
    seen, reasons, eligible = set(), {}, []
    for row in map(
        with_text_features, sorted(reviews, key=lambda row: row["review_id"])
    ):
        dedup_key = (row["user_id"], row["parent_asin"])
        if dedup_key in seen:
            reasons[row["review_id"]] = "duplicate"
        elif None in dedup_key or not has_rating(row):
            reasons[row["review_id"]] = "missing_value"
        elif not 10 <= row["text_length"] <= 2000:
            reasons[row["review_id"]] = (
                "text_too_short" if row["text_length"] < 10 else "text_too_long"
            )
        elif not 1 <= row["rating"] <= 5:
            reasons[row["review_id"]] = "rating_range"
        else:
            eligible.append({**row, "title": row["title"] or ""})
        seen.add(dedup_key)
    retained, drop_steps = prune_kcore(eligible)
    return retained, reasons | {
        review_id: "sparse_user" if step % 2 else "sparse_item"
        for review_id, step in drop_steps.items()
    }


def preprocess(reviews: list[dict], listings: list[dict]) -> list[dict]:
    rows = [with_time_features(row) for row in filter_reviews(reviews)[0]]
    start = min((row["datetime"] for row in rows if row["datetime"]), default=None)
    for row in rows:
        row["days_since_start"] = row["datetime"] and (row["datetime"] - start).days
    for entity, key in ENTITY_ID_COLUMNS.items():
        for code, (_, group) in enumerate(sorted(group_rows(rows, key).items())):
            stats = id_statistics(group, entity)
            for row in group:
                row.update(stats, **{f"{entity}_id_encoded": code})

    listings_by_item = group_rows(listings, "parent_asin")
    joined = [
        row
        | {
            name: listing.get(name)
            for name in ("main_category", "average_rating", "rating_number")
        }
        for row in rows
        for listing in listings_by_item[row["parent_asin"]] or [{}]
    ]
    labels = [
        "Unknown" if row["main_category"] is None else row["main_category"]
        for row in joined
    ]
    distinct_labels = sorted(set(labels))
    return [
        {**row, "category_encoded": distinct_labels.index(label)}
        for row, label in zip(joined, labels)
    ]


@cache
def preprocessed(data_dir: str) -> list[dict]:
    return preprocess(
        read_table_records(data_dir, "reviews"),
        read_table_records(data_dir, "item_meta"),
    )


def build_updated_table(data_dir: str) -> list[dict]:
    """Preprocess the reviews followed by the feed messages, preserving the ID encodings from the reviews alone."""
    reviews = {row["review_id"]: row for row in read_table_records(data_dir, "reviews")}
    messages = {
        row["feed_id"]: row for row in read_table_records(data_dir, "review_feed")
    }
    source_rows = [
        rows[key] | {"origin": origin, "source_id": key}
        for origin, rows in (("reviews", reviews), ("feed", messages))
        for key in sorted(rows)
    ]
    reindexed = [row | {"review_id": index} for index, row in enumerate(source_rows)]
    table, initial = preprocess(
        reindexed, read_table_records(data_dir, "item_meta")
    ), preprocessed(data_dir)
    for entity, key in ENTITY_ID_COLUMNS.items():
        existing_ids = {row[key] for row in initial}
        codes = {
            entity_id: code
            for code, entity_id in enumerate(
                sorted(existing_ids)
                + sorted({row[key] for row in table} - existing_ids)
            )
        }
        table = [row | {f"{entity}_id_encoded": codes[row[key]]} for row in table]
    initial_keys = {("reviews", row["review_id"]) for row in initial}
    return [
        row | {"is_new": (row["origin"], row["source_id"]) not in initial_keys}
        for row in table
    ]


def split_by_time(rows: list[dict]) -> list[dict]:
    ordered = sorted(
        rows,
        key=lambda row: (
            row["datetime"] or datetime.max.replace(tzinfo=UTC),
            row["review_id"],
        ),
    )
    train_end = len(rows) * 8 // 10
    val_end = len(rows) * 9 // 10
    return [
        {
            **row,
            "split": (
                "train" if index < train_end else "val" if index < val_end else "test"
            ),
        }
        for index, row in enumerate(ordered)
    ]


def json_object(line: str) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_line(line: str, data_type: str) -> dict | None:
    """Parse a JSON line into typed fields, or return None if it is malformed."""
    type_checks = {
        "string": lambda value: isinstance(value, str),
        "boolean": lambda value: isinstance(value, bool),
        "bigint": lambda value: type(value) is int and -(2**63) <= value < 2**63,
        "double": lambda value: type(value) in (int, float),
        "array<string>": lambda value: isinstance(value, list)
        and all(isinstance(item, str | None) for item in value),
    }
    record = json_object(line)
    fields = FIELDS[data_type]
    if record is None or not all(
        record.get(name) is None or type_checks[dtype](record[name])
        for name, dtype in fields.items()
    ):
        return None
    return {
        name: (
            float(record[name])
            if dtype == "double" and record.get(name) is not None
            else record.get(name)
        )
        for name, dtype in fields.items()
    }


def parse_export(lines: list[dict], data_type: str) -> dict[str, list[dict]]:
    """Parse non-blank lines into rows grouped by category. Rows flagged ``broken`` have null fields."""
    rows_by_category = {}
    for line in lines:
        if match := re.fullmatch(
            rf"raw_{data_type.removesuffix('s')}_(.+)\.jsonl", line["file_name"]
        ):
            rows = rows_by_category.setdefault(match[1], [])
            if line["line"].strip():
                fields = parse_line(line["line"], data_type)
                rows.append(
                    {
                        "line_id": line["line_id"],
                        "category": match[1],
                        "broken": not fields,
                        **(fields or dict.fromkeys(FIELDS[data_type])),
                    }
                )
    return rows_by_category


def items_by_user(split_rows: Iterable[dict], split: str) -> dict[str, set[str]]:
    rows_by_user = group_rows(
        (row for row in split_rows if row["split"] == split), "user_id"
    )
    return {
        user: {row["parent_asin"] for row in rows}
        for user, rows in rows_by_user.items()
    }


def ranking_metrics(
    recommendations: Mapping[str, Sequence[str]], split_rows: list[dict]
) -> list[dict]:
    train = items_by_user(split_rows, "train")
    test = items_by_user(split_rows, "test")
    catalogue = set().union(*train.values())
    relevant = {
        user: items
        for user in train
        if (items := (test.get(user, set()) & catalogue) - train[user])
    }
    report = []
    for k in (1, 5, 10, 20, 50, 100):
        recalls, ndcgs = [], []
        for user, relevant_items in relevant.items():
            hits = [
                rank
                for rank, item in enumerate(recommendations[user][:k], start=1)
                if item in relevant_items
            ]
            ideal_ranks = range(1, min(k, len(relevant_items)) + 1)
            recalls.append(len(hits) / len(relevant_items))
            ndcgs.append(
                sum(1 / math.log2(rank + 1) for rank in hits)
                / sum(1 / math.log2(rank + 1) for rank in ideal_ranks)
            )
        means = {
            name: statistics.fmean(values) if values else None
            for name, values in (("recall", recalls), ("ndcg", ndcgs))
        }
        report.append({"k": k, "users": len(relevant), **means})
    return report


def popularity_lists(split_rows: list[dict]) -> dict[str, list[str]]:
    train = items_by_user(split_rows, "train")
    counts = Counter(item for items in train.values() for item in items)
    ranked_items = sorted(counts, key=lambda item: (-counts[item], item))
    return {
        user: [item for item in ranked_items[: 100 + len(seen)] if item not in seen]
        for user, seen in train.items()
    }
