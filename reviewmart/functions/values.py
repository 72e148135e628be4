"""SQL expressions for ratings, numeric strings and blank text.

Each helper takes and returns SQL strings, so it can be composed inside ``selectExpr`` and ``where``.
"""

import json

# Unicode White_Space and the separators U+001C to U+001F, for use inside a regex character class.
WHITE_SPACE = r"\s\p{Z}\x1c-\x1f\x85"

_DECIMAL_PATTERN = (
    r"^ *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"

# Treat NaN as a missing rating, because Spark sorts it above every number and propagates it through sums.
RATING = "nanvl(rating, NULL)"
VALID_RATING = "rating BETWEEN 1 AND 5"
INVALID_RATING = f"coalesce({RATING} NOT BETWEEN 1 AND 5, false)"
HAS_IDS = "user_id IS NOT NULL AND parent_asin IS NOT NULL"


def collection_literal(numbers: list | dict, sql_type: str) -> str:
    """Encode a list or dict of numbers as one literal; ``array(...)`` would add a plan node per element."""
    return f"from_json('{json.dumps(numbers)}', '{sql_type}')"


def rating_between(min_rating: float, max_rating: float) -> str:
    """Check that the rating is within the inclusive range. Null and NaN never match."""
    return f"rating BETWEEN double('{float(min_rating)}') AND double('{float(max_rating)}')"


def parse_double(text: str) -> str:
    """Parse ``text`` as a finite double in decimal notation, or null if it is invalid."""
    return f"IF({text} RLIKE r'{_DECIMAL_PATTERN}' AND abs(double({text})) < double('inf'), double({text}), NULL)"


def parse_bigint(text: str) -> str:
    """Parse ``text`` as a 64-bit integer in ASCII digits, or null if it is invalid."""
    return f"IF({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS BIGINT), NULL)"


def is_blank(text: str) -> str:
    """Check whether ``text`` is null, empty or only whitespace."""
    return f"({text} IS NULL OR {text} NOT RLIKE r'[^{WHITE_SPACE}]')"


def round_statistic(number: str) -> str:
    """Round ``number`` half to even at three decimal places, the precision of all stored statistics."""
    return f"bround({number}, 3)"


def sparsity(num_interactions: str, num_users: str, num_items: str) -> str:
    """Compute the fraction of empty cells in the user-item matrix, or null if there are no users or items."""
    return f"1 - try_divide({num_interactions}, double({num_users}) * {num_items})"
