"""Data quality checks. They only report issues and never modify or reject their input."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Row

from reviewmart.functions.times import is_valid_epoch
from reviewmart.functions.values import INVALID_RATING, is_blank
from reviewmart.operators.frames import aggregate, with_expressions
from reviewmart.schemas import USER_ITEM_KEY, REQUIRED_COLUMNS

# SQL predicate for each issue, evaluated on a group's counts. Up to 10% of texts may be empty.
_ISSUE_CONDITIONS = {
    "invalid_ratings": "invalid_ratings > 0",
    "empty_texts": "empty_texts * 10 > total_rows",
    "duplicates": "duplicate_rows > 0",
}


def missing_columns(
    columns: Collection[str], data_type: str | None = None
) -> list[str]:
    """Return the missing required columns. ``data_type`` defaults to reviews if ``rating`` exists, else meta."""
    required = REQUIRED_COLUMNS[
        data_type or ("reviews" if "rating" in columns else "meta")
    ]
    return sorted(set(required) - set(columns))


def quality_report(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count out-of-range ratings, empty texts and duplicate user-item pairs per group, and flag issues.

    A check whose columns are missing counts zero; missing required columns are reported as a separate issue.
    """
    columns = set(df.columns)
    pair_key = USER_ITEM_KEY if columns.issuperset(USER_ITEM_KEY) else ()
    pair_counts = aggregate(
        df,
        [*group_by, *pair_key],
        n="count(*)",
        invalid=f"count_if({INVALID_RATING if 'rating' in columns else 'false'})",
        empty=f"count_if({is_blank('text') if {'rating', 'text'} <= columns else 'false'})",
    )
    counts = aggregate(
        pair_counts,
        group_by,
        total_rows="coalesce(sum(n), 0)",
        invalid_ratings="coalesce(sum(invalid), 0)",
        empty_texts="coalesce(sum(empty), 0)",
        duplicate_rows=f"coalesce(sum({'n - 1' if pair_key else '0'}), 0)",
    )
    return with_issues(counts, lacks_columns=bool(missing_columns(columns)))


def with_issues(counts: DataFrame, lacks_columns: bool = False) -> DataFrame:
    """Add ``issues`` (the names of the failed checks) and ``is_valid``."""
    conditions = {"missing_columns": str(lacks_columns), **_ISSUE_CONDITIONS}
    issues_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return with_expressions(
        with_expressions(counts, issues=f"array_compact(array({issues_sql}))"),
        is_valid="size(issues) = 0",
    )


def describe_issues(report: Row, missing_column_names: Sequence[str]) -> list[str]:
    """Format the issues in one :func:`quality_report` row as human-readable messages."""
    messages = {
        "invalid_ratings": f"{report.invalid_ratings} ratings lie outside 1 to 5",
        "empty_texts": f"{report.empty_texts} of {report.total_rows} texts are empty",
        "duplicates": f"{report.duplicate_rows} rows repeat a user and item",
    }
    schema_issues = (
        [f"required columns are missing: {', '.join(missing_column_names)}"]
        if missing_column_names
        else []
    )
    return schema_issues + [
        message for name, message in messages.items() if name in report.issues
    ]


def validate(df: DataFrame) -> tuple[bool, list[str]]:
    """Return whether a review or item metadata table passes all checks, along with any issue messages."""
    [report] = quality_report(df).collect()
    return report.is_valid, describe_issues(report, missing_columns(df.columns))


def timestamp_report(reviews: DataFrame) -> DataFrame:
    """Count timestamps that are valid epoch seconds per category, and break down the invalid ones by reason.

    A review without a timestamp sorts last and ends up in the test split; one at or before the epoch shifts
    ``days_since_start`` for all other rows. Check for both before a temporal split.
    """
    is_valid_seconds = is_valid_epoch("timestamp")
    return aggregate(
        reviews,
        ["category"],
        total_rows="count(*)",
        usable=f"count_if(timestamp > 0 AND {is_valid_seconds})",
        missing="count_if(timestamp IS NULL)",
        not_after_epoch=f"count_if(timestamp <= 0 AND {is_valid_seconds})",
        in_milliseconds=f"count_if(NOT {is_valid_seconds} AND {is_valid_epoch('timestamp', 'ms')})",
        out_of_range=f"count_if(NOT {is_valid_epoch('timestamp', 'ms')})",
    )
