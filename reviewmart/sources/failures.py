"""Isolate read failures so that one category's corrupt file does not fail the other categories."""

import logging
from collections.abc import Callable, Sequence
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

log = logging.getLogger(__name__)

# Exception types raised by a failed read or write, depending on which layer detects the failure.
STORAGE_ERRORS = (OSError, Py4JJavaError, PySparkException)

Result = TypeVar("Result")


def read_skipping_corrupt(
    categories: Sequence[str], read_fn: Callable[[Sequence[str]], Result]
) -> tuple[Result | None, list[str]]:
    """Call ``read_fn`` on the categories with readable files and return its result along with those categories.

    All categories are first read in one job, and are retried individually only if Spark reports a corrupt
    file. Other failures, such as a cluster outage, do not indicate bad data and are re-raised.
    """
    try:
        return read_fn(categories) if categories else None, list(categories)
    except STORAGE_ERRORS as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        if len(categories) == 1:
            log.error("Cannot read the files of %s: %s", categories[0], error)
            return None, []
        readable_categories = [
            name for name in categories if read_skipping_corrupt([name], read_fn)[1]
        ]
        if len(readable_categories) == len(categories):
            raise
    return read_skipping_corrupt(readable_categories, read_fn)
