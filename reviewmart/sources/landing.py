"""Parse export files into typed staging tables, to be validated before publishing."""

import logging
from collections import Counter
from collections.abc import Sequence
from itertools import compress

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from reviewmart.operators.sampling import sample_per_category
from reviewmart.operators.validation import describe_issues, quality_report
from reviewmart.schemas import FIELDS, REQUIRED_COLUMNS, to_ddl
from reviewmart.sources.category_files import CategoryFiles, count_rows_per_category
from reviewmart.sources.export import Export, file_name, with_category
from reviewmart.sources.failures import read_skipping_corrupt
from reviewmart.sources.files import Location
from reviewmart.sources.json_lines import further_fields, parse_lines

log = logging.getLogger(__name__)

# Column that holds fields not declared in the schema, as a map from field name to JSON string.
EXTRA_FIELDS = "further_fields"


def landed_schema(data_type: str) -> str:
    """Return the DDL schema of a landed "reviews" or "meta" table."""
    return to_ddl({"line_id": "bigint", "category": "string", **FIELDS[data_type]})


def read_landed(
    folder: Location, data_type: str, categories: Sequence[str] | None = None
) -> DataFrame:
    """Read the landed "reviews" or "meta" tables for ``categories``, by default all those in ``folder``."""
    files = CategoryFiles(folder, data_type)
    return files.read(
        list(files.found()) if categories is None else categories,
        landed_schema(data_type),
    )


class Landing:
    """Parses and stages the files of one data type, for all categories in a single job.

    A file's status is only known after its last line, so all rows are written first and malformed
    lines are counted from the output. Accepted tables are then moved rather than copied.
    With ``keep_further``, they also include the ``EXTRA_FIELDS`` column.
    """

    def __init__(
        self,
        export: Export,
        data_type: str,
        categories: Sequence[str],
        staging: Location,
        keep_further: bool = False,
    ) -> None:
        self._data_type = data_type
        self._keep_further = keep_further
        self._parsed = CategoryFiles(staging / "_parsed", data_type)
        self._kept = CategoryFiles(staging, data_type)
        files = {category: file_name(data_type, category) for category in categories}
        self._offered = [
            category for category in categories if files[category] in export.file_names
        ]
        lines, self._read = read_skipping_corrupt(
            self._offered, lambda subset: export.lines([files[name] for name in subset])
        )
        self.broken_lines: Counter[str] = Counter()
        if self._read:
            self._parse(lines)
            self.broken_lines = count_rows_per_category(
                self.rows(self._read).filter("line_id IS NULL")
            )

    def status(self, category: str) -> str:
        """Return the category's file status: "missing", "broken" (unreadable or has a malformed line) or "ok"."""
        if category not in self._offered:
            return "missing"
        return (
            "ok"
            if category in self._read and not self.broken_lines[category]
            else "broken"
        )

    def rows(self, categories: Sequence[str]) -> DataFrame:
        """Read the parsed rows of the given categories. Must be called before :meth:`keep` moves them."""
        extra_ddl = (
            f", {EXTRA_FIELDS} map<string, string>" if self._keep_further else ""
        )
        return self._parsed.read(categories, landed_schema(self._data_type) + extra_ddl)

    def warn_about_findings(self, categories: Sequence[str]) -> None:
        """Log the categories' data quality issues as warnings. Must be called before :meth:`keep` moves them."""
        required = REQUIRED_COLUMNS[self._data_type]
        for report in sorted(
            quality_report(self.rows(categories), ["category"]).collect()
        ):
            missing_columns = sorted(
                name
                for name in self._parsed.absent_fields(report.category)
                if name in required
            )
            if issues := describe_issues(report, missing_columns):
                log.warning(
                    "Findings in the %s of %s: %s",
                    self._data_type,
                    report.category,
                    "; ".join(issues),
                )

    def keep(self, categories: Sequence[str]) -> None:
        """Move the categories' tables to the root of the staging directory for publishing."""
        for category in categories:
            self._parsed.location(category).move_to(self._kept.location(category))

    def keep_sample(self, categories: Sequence[str], sample_size: int) -> None:
        """Like :meth:`keep`, but stage a uniform sample of at most ``sample_size`` rows per category."""
        self._kept.write(
            sample_per_category(self.rows(categories), sample_size, ["line_id"]),
            categories,
        )
        for category in categories:
            self._kept.note_absent_fields(
                category, self._parsed.absent_fields(category)
            )

    def _parse(self, lines: DataFrame) -> None:
        fields = FIELDS[self._data_type]
        observation = Observation()
        parsed = parse_lines(with_category(lines, self._data_type), fields)
        # The collected set stays small: there are few fields, and at most one entry per category and field subset.
        observed = parsed.observe(
            observation, expr("collect_set(struct(category, has_keys)) AS shapes")
        )
        extra_cols = (
            [f"{further_fields(fields)} AS {EXTRA_FIELDS}"]
            if self._keep_further
            else []
        )
        # Flag malformed lines with a null line_id, so that valid tables need no status column.
        typed = observed.selectExpr(
            "IF(problem IS NULL, line_id, NULL) AS line_id",
            "category",
            *fields,
            *extra_cols,
        )
        self._parsed.write(typed, self._read)
        field_masks = observation.get.get("shapes", [])
        present = {
            (category, name)
            for category, mask in field_masks
            for name in compress(fields, mask)
        }
        for category in self._read:
            self._parsed.note_absent_fields(
                category, [name for name in fields if (category, name) not in present]
            )
