"""Load categories from the export using a read-through Parquet cache."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from reviewmart.operators.frames import create_report_df
from reviewmart.operators.sampling import sample_per_category
from reviewmart.schemas import FIELDS
from reviewmart.sources.category_files import CategoryFiles, count_rows_per_category
from reviewmart.sources.export import Export, available_categories, try_list_files
from reviewmart.sources.failures import STORAGE_ERRORS, read_skipping_corrupt
from reviewmart.sources.files import Location, new_temp_location
from reviewmart.sources.landing import Landing, read_landed

log = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """Raised when an explicitly requested category cannot be loaded."""


@dataclass(frozen=True)
class Loaded:
    """The successfully loaded rows, labelled by ``category``, and the load status of each category."""

    frame: DataFrame
    hits: list[str]
    refreshed: list[str]
    failures: dict[str, str]

    def action(self, category: str) -> str:
        return (
            "failed"
            if category in self.failures
            else "hit" if category in self.hits else "refreshed"
        )


@dataclass(frozen=True)
class CategoryLoader:
    """Loads a category from the cache while its entry is fresh, and from the export otherwise."""

    export: Export
    categories: Sequence[str]
    cache_dir: Location
    max_age: timedelta = timedelta(hours=24)
    clock: Callable[[], datetime] = lambda: datetime.now(UTC)

    def load(
        self,
        categories: Sequence[str] | None = None,
        data_type: str = "reviews",
        use_cache: bool = True,
        sample_size: int | None = None,
    ) -> Loaded:
        """Load the "reviews" or "meta" data for ``categories``, by default the configured ones.

        A category whose file is missing or has a malformed line is reported and skipped; its old cache entry
        is retained but not returned. An unreadable cache entry is treated as stale. The cache holds full tables,
        and sampling applies only to the returned rows.
        """
        requested = list(
            dict.fromkeys(self.categories if categories is None else categories)
        )
        hits = self._intact(
            [
                name
                for name in requested
                if use_cache and self._is_fresh(name, data_type)
            ],
            data_type,
        )
        misses = [name for name in requested if name not in hits]
        folder, failures = (
            self._reload(misses, data_type, use_cache)
            if misses
            else (self.cache_dir, {})
        )
        refreshed = [name for name in misses if name not in failures]

        for category, reason in failures.items():
            log.error("Could not load %s: %s", category, reason)
        log.info(
            "Loaded the %s of %d of %d categories",
            data_type,
            len(requested) - len(failures),
            len(requested),
        )
        df = read_landed(self.cache_dir, data_type, hits).unionByName(
            read_landed(folder, data_type, refreshed)
        )
        return Loaded(
            sample_per_category(df, sample_size, ["line_id"]), hits, refreshed, failures
        )

    def load_category(
        self,
        category: str,
        data_type: str = "reviews",
        use_cache: bool = True,
        sample_size: int | None = None,
    ) -> DataFrame:
        """Load a single category with :meth:`load`, raising :class:`LoadError` on failure."""
        result = self.load([category], data_type, use_cache, sample_size)
        if result.failures:
            raise LoadError(f"Could not load {category}: {result.failures[category]}")
        return result.frame

    def refresh(self) -> DataFrame:
        """Reload stale cache entries, and report the action and row counts per category and data type."""
        report = []
        for data_type in FIELDS:
            result = self.load(data_type=data_type)
            cached, served = self._cached_rows(data_type), count_rows_per_category(
                result.frame
            )
            report += [
                (name, data_type, result.action(name), served[name], cached[name])
                for name in self.categories
            ]
        schema = "category string, data_type string, action string, rows_served bigint, rows_cached bigint"
        return create_report_df(self.cache_dir.spark, report, schema)

    def available_categories(self) -> list[str]:
        """Return the categories that have reviews in the export."""
        return available_categories(self.export, self.categories)

    def _is_fresh(self, category: str, data_type: str) -> bool:
        written_at = (
            CategoryFiles(self.cache_dir, data_type).location(category).written_at()
        )
        return written_at is not None and self.clock() - written_at < self.max_age

    def _intact(self, categories: Sequence[str], data_type: str) -> list[str]:
        """Return the categories whose cached tables can be fully scanned without errors."""

        def scan_tables(subset: Sequence[str]) -> None:
            read_landed(self.cache_dir, data_type, subset).write.format("noop").mode(
                "append"
            ).save()

        return read_skipping_corrupt(categories, scan_tables)[1]

    def _cached_rows(self, data_type: str) -> Counter[str]:
        cached = list(CategoryFiles(self.cache_dir, data_type).found())
        counts, _ = read_skipping_corrupt(
            cached,
            lambda subset: count_rows_per_category(
                read_landed(self.cache_dir, data_type, subset)
            ),
        )
        return counts or Counter()

    def _reload(
        self, categories: Sequence[str], data_type: str, use_cache: bool
    ) -> tuple[Location, dict[str, str]]:
        """Ingest the categories into the cache, or a temporary directory if the cache is disabled or unwritable.

        Return the output directory and the failure reasons by category.
        """
        if try_list_files(self.export) is None:
            return self.cache_dir, dict.fromkeys(
                categories, "the export cannot be listed"
            )
        if use_cache:
            try:
                return self.cache_dir, self._land(categories, data_type, self.cache_dir)
            except STORAGE_ERRORS as error:
                log.warning(
                    "Could not write to the cache at %s, loading without it: %s",
                    self.cache_dir,
                    error,
                )
        temp_dir = new_temp_location(self.cache_dir.spark, "uncached")
        return temp_dir, self._land(categories, data_type, temp_dir)

    def _land(
        self, categories: Sequence[str], data_type: str, folder: Location
    ) -> dict[str, str]:
        with folder.publishing() as staging_dir:
            landing = Landing(self.export, data_type, categories, staging_dir)
            valid = [name for name in categories if landing.status(name) == "ok"]
            landing.warn_about_findings(valid)
            landing.keep(valid)
        return {
            name: f"its {data_type} file is {landing.status(name)}"
            for name in categories
            if name not in valid
        }
