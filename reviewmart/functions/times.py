"""SQL expressions for epoch timestamps. They use UTC regardless of the session time zone."""

SECONDS_PER_DAY = 86_400

# Limit on epoch seconds for a 64-bit nanosecond timestamp (years 1677 to 2262). Training code that
# loads the tables with pandas or Arrow cannot represent dates outside this range.
MAX_EPOCH_SECONDS = 9_223_372_036

_TICKS_PER_SECOND = {"s": 1, "ms": 1_000}


def is_valid_epoch(epoch: str, unit: str = "s") -> str:
    """Check that ``epoch``, in seconds ("s") or milliseconds ("ms"), is within the supported date range."""
    if unit not in _TICKS_PER_SECOND:
        raise ValueError(
            f"The time unit must be one of {list(_TICKS_PER_SECOND)}, not {unit!r}"
        )
    limit = MAX_EPOCH_SECONDS * _TICKS_PER_SECOND[unit]
    return f"{epoch} BETWEEN {-limit} AND {limit}"


def epoch_to_timestamp(epoch: str, unit: str = "s") -> str:
    """Convert ``epoch`` to a timestamp, or null if it is missing or out of range."""
    is_valid = is_valid_epoch(epoch, unit)
    return f"timestamp_micros(bigint(IF({is_valid}, {epoch}, NULL) * {1_000_000 // _TICKS_PER_SECOND[unit]}L))"


def utc_date(timestamp: str) -> str:
    """Extract the UTC date from a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def utc_hour(timestamp: str) -> str:
    """Extract the UTC hour (0 to 23) from a timestamp."""
    return f"int(pmod(unix_seconds({timestamp}), {SECONDS_PER_DAY}) DIV 3600)"
