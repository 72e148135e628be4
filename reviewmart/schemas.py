"""Explicit schemas for all inputs. Schema inference is not used."""

from collections.abc import Mapping

REVIEW_FIELDS = {
    "user_id": "string",
    "parent_asin": "string",
    "rating": "double",
    "title": "string",
    "text": "string",
    "timestamp": "bigint",
    "verified_purchase": "boolean",
}

META_FIELDS = {
    "parent_asin": "string",
    "main_category": "string",
    "title": "string",
    "average_rating": "double",
    "rating_number": "bigint",
    "features": "array<string>",
    "description": "array<string>",
}

# Core files contain ratings without review text and store all values as strings.
CORE_FIELDS = {
    "user_id": "string",
    "parent_asin": "string",
    "rating": "string",
    "timestamp": "string",
}

FIELDS = {"reviews": REVIEW_FIELDS, "meta": META_FIELDS}

# A file fails validation if it is missing any column required for its data type.
REQUIRED_COLUMNS = {
    "reviews": ("user_id", "parent_asin", "rating", "title", "text", "timestamp"),
    "meta": (
        "parent_asin",
        "main_category",
        "title",
        "average_rating",
        "rating_number",
    ),
}

# ID column for each entity in a user-item interaction.
ENTITY_ID_COLUMNS = {"user": "user_id", "item": "parent_asin"}
USER_ITEM_KEY = tuple(ENTITY_ID_COLUMNS.values())

TABLES = {
    "reviews": {"review_id": "bigint", "category": "string", **REVIEW_FIELDS},
    "item_meta": {"category": "string", **META_FIELDS},
    "core_interactions": {"category": "string", "split": "string", **CORE_FIELDS},
    "source_lines": {"line_id": "bigint", "file_name": "string", "line": "string"},
    "review_feed": {
        "feed_id": "bigint",
        "received_at": "timestamp",
        "category": "string",
        **REVIEW_FIELDS,
    },
    "category_config": {"category": "string", "core_selected": "boolean"},
    "cache_files": {"file_name": "string", "modified_at": "timestamp"},
    "stop_words": {"word": "string"},
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())
