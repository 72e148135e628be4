"""Resumable end-to-end pipelines that turn the raw export into training data."""

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict, replace
from typing import Any

from pyspark.sql import DataFrame

from reviewmart.config import JobConfig
from reviewmart.operators.cleaning import harmonise_schema
from reviewmart.operators.splits import temporal_split
from reviewmart.plans import training_data
from reviewmart.plans.core_ingest import ingest_core, read_core_splits
from reviewmart.plans.preprocessing import (
    TABLE_NAME,
    Preprocessing,
    publish_table,
    write_splits,
)
from reviewmart.plans.raw_ingest import ingest_raw
from reviewmart.sources.export import Export, FolderExport
from reviewmart.sources.files import Location
from reviewmart.sources.landing import read_landed
from reviewmart.sources.tables import ROW_IDENTITY, read_with_row_identity

log = logging.getLogger(__name__)

_STAGE_MANIFEST = "_stage.json"


def build_training_splits(
    config: JobConfig, output: Location, export: Export | None = None
) -> DataFrame:
    """Build the ``landed``, ``preprocessed`` and ``splits`` stages under ``output`` and return the splits.

    A stage is reused if a previous run completed it with the same settings and the same upstream
    build. The export (by default the ``config.source`` directory) is assumed to be unchanged.
    """
    landed_dir = output / "landed"
    preprocessed_dir = output / "preprocessed"
    settings = config.preprocessing

    def ingest(stage_dir: Location) -> None:
        ingest_raw(
            export or FolderExport(output.spark, config.source),
            config.categories,
            stage_dir,
            validate=True,
        )

    def preprocess(stage_dir: Location) -> None:
        reviews = read_landed(landed_dir, "reviews").withColumnRenamed(
            "line_id", "review_id"
        )
        publish_table(
            Preprocessing(reviews, read_landed(landed_dir, "meta"), settings), stage_dir
        )

    def split(stage_dir: Location) -> None:
        table = read_with_row_identity(preprocessed_dir / TABLE_NAME)
        split_result = temporal_split(
            table,
            settings.train_split,
            settings.val_split,
            ["review_id", *ROW_IDENTITY],
        )
        write_splits(
            replace(split_result, frame=split_result.frame.drop(*ROW_IDENTITY)),
            stage_dir,
        )

    ingest_build_id = _run_stage(
        output,
        "landed",
        ingest,
        source=config.source,
        categories=sorted(config.categories),
    )
    preprocess_build_id = _run_stage(
        output,
        "preprocessed",
        preprocess,
        upstream=ingest_build_id,
        settings=asdict(settings),
    )
    _run_stage(output, "splits", split, upstream=preprocess_build_id)
    return (output / "splits").read()


def build_combined_interactions(
    config: JobConfig,
    output: Location,
    export: Export | None = None,
    core_splits: DataFrame | None = None,
) -> DataFrame:
    """Build the ``landed`` and ``combined`` stages under ``output`` and return the indexed interactions.

    Reviews, metadata and core rows are ingested per category, and a category's core rows replace its
    reviews. No row limit is applied, and review fields outside the schema are kept in ``further_fields``.
    Stages are reused as in :func:`build_training_splits`.
    """
    spark = output.spark
    landed_dir = output / "landed"

    def ingest(stage_dir: Location) -> None:
        ingest_raw(
            export or FolderExport(spark, config.source),
            config.categories,
            stage_dir,
            keep_further=True,
        )
        if config.core_categories:
            splits = core_splits or read_core_splits(
                Location(spark, config.core_source), config.core_categories
            )
            ingest_core(splits, config.core_categories, stage_dir)

    def combine(stage_dir: Location) -> None:
        empty_df = harmonise_schema(
            read_landed(landed_dir, "reviews", []).drop("line_id")
        )
        training_data.prepare(
            (
                training_data.read_category_folder(landed_dir)
                if landed_dir.names()
                else empty_df
            ),
            stage_dir,
        )

    sources = [
        config.source,
        sorted(config.categories),
        config.core_source,
        sorted(config.core_categories),
    ]
    _run_stage(
        output,
        "combined",
        combine,
        upstream=_run_stage(output, "landed", ingest, sources=sources),
    )
    return (output / "combined" / training_data.TABLE_NAME).read()


def _run_stage(
    output: Location, name: str, build: Callable[[Location], None], **inputs: Any
) -> str:
    """Build and publish a stage unless its manifest records the same inputs. Return its build id."""
    output.finish_publishing()
    manifest_path = output / name / _STAGE_MANIFEST
    manifest = json.loads(manifest_path.read_text()) if manifest_path.exists() else {}
    if manifest.get("inputs") == inputs:
        log.info("Reusing the finished stage %s", name)
        return manifest["build"]
    manifest = {"inputs": inputs, "build": uuid.uuid4().hex}
    with output.publishing() as staging:
        build(staging / name)
        (staging / name / _STAGE_MANIFEST).write_text(json.dumps(manifest, indent=2))
    return manifest["build"]
