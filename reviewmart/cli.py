"""Command-line entry points. All paths except the config path may be on any file system that Spark can access."""

import logging
from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reviewmart import queries
from reviewmart.config import JobConfig, PreprocessSettings, SearchSettings, load_config
from reviewmart.operators.frames import with_expressions, create_report_df
from reviewmart.operators.ids import id_mappings
from reviewmart.operators.sampling import DEFAULT_SEED
from reviewmart.plans import core_ingest, training_data
from reviewmart.plans.deliveries import InteractionStore, UserStatisticsStore
from reviewmart.plans.end_to_end import (
    build_combined_interactions,
    build_training_splits,
)
from reviewmart.plans.mappings import MappingStore
from reviewmart.plans.preprocessing import (
    REQUIRED_INPUT,
    Preprocessing,
    publish_splits,
    publish_table,
)
from reviewmart.plans.profiling import export_statistics, write_profile
from reviewmart.plans.raw_ingest import ingest_raw
from reviewmart.plans.recommendation import ModelFolder
from reviewmart.plans.training_table import TrainingTable
from reviewmart.retrieval.evaluation import Holdout, popularity_metrics
from reviewmart.schemas import TABLES, to_ddl
from reviewmart.session import build_session
from reviewmart.sources.category_files import read_metadata, read_reviews
from reviewmart.sources.export import FolderExport, available_categories
from reviewmart.sources.files import Location
from reviewmart.sources.loader import CategoryLoader
from reviewmart.streaming import intake, monitoring
from reviewmart.streaming.runner import StreamJob, read_stream

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 40
_PATH_OPTION_SUFFIXES = ("_dir", "feed", "reviews", "history")

_FEED_MONITORS = {
    "first-interactions": monitoring.first_interactions,
    "validation": monitoring.validation_counts,
    "daily-activity": monitoring.daily_activity,
}
_STREAMS = (
    "land",
    "clean",
    "encode",
    "item-statistics",
    "user-threshold",
    *_FEED_MONITORS,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its report if it has one, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(args.log_level)
    try:
        spark = SparkSession.getActiveSession() or build_session(
            f"reviewmart {args.command}"
        )
        report_df = args.job(spark, _resolve_args(spark, args))
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 1
    if report_df is not None:
        report_df.show(_MAX_DISPLAY_ROWS, truncate=60)
    return 0


def _resolve_args(spark: SparkSession, args: Namespace) -> Namespace:
    """Return the arguments with the config loaded and every other path converted to a :class:`Location`."""
    provided = {name: value for name, value in vars(args).items() if value is not None}
    resolved = {
        name: Location(spark, path)
        for name, path in provided.items()
        if name.endswith(_PATH_OPTION_SUFFIXES)
    }
    if "config" in provided:
        resolved["config"] = load_config(args.config)
    return Namespace(**vars(args) | resolved)


def _ingest_raw(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the export's review and metadata files as Parquet, per category."""
    export = FolderExport(spark, args.config.source)
    categories = args.categories or args.config.categories
    return ingest_raw(
        export,
        categories,
        args.output_dir,
        args.sample_size,
        keep_further=not args.declared_only,
    )


def _list_categories(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the categories that the export has reviews for."""
    categories = available_categories(
        FolderExport(spark, args.config.source), args.config.categories
    )
    rows = [(name, name in args.config.categories) for name in categories]
    return create_report_df(spark, rows, "category string, configured boolean")


def _refresh_cache(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reload stale categories in the cache."""
    return _create_loader(spark, args).refresh()


def _category_stats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute summary statistics from a sample of each category, loaded through the cache."""
    return export_statistics(_create_loader(spark, args), args.categories)


def _ingest_core(spark: SparkSession, args: Namespace) -> DataFrame:
    """Union the <category>/{train,valid,test}.parquet files of the 5-core dataset."""
    config = args.config or JobConfig()
    source = args.source_dir or Location(spark, config.core_source)
    categories = args.categories or config.core_categories or source.names()
    splits = core_ingest.read_core_splits(source, categories)
    return core_ingest.ingest_core(
        splits, categories, args.output_dir, args.max_per_category, args.combine
    ).report


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Combine review and core tables into one balanced, indexed interaction table."""
    interactions = training_data.read_category_folder(args.data_dir)
    training_data.prepare(
        interactions, args.output_dir, args.max_per_category, args.seed
    )


def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile every review table in a directory, and save the summary as CSV."""
    return write_profile(read_reviews(args.data_dir), args.output_dir)


def _preprocess(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean, filter, add features to and encode the reviews in a directory, and optionally split them."""
    reviews_df = read_reviews(args.data_dir, REQUIRED_INPUT)
    pipeline = Preprocessing(
        reviews_df, read_metadata(args.data_dir), args.config.preprocessing
    )
    if args.split == "temporal":
        publish_splits(pipeline, pipeline.split_by_time(), args.output_dir)
    elif args.split == "random":
        publish_splits(pipeline, pipeline.split_at_random(args.seed), args.output_dir)
    else:
        publish_table(pipeline, args.output_dir)
    return pipeline.retention()


def _build_splits(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build temporal splits from the export, reusing stages completed by an earlier run."""
    return build_training_splits(args.config, args.output_dir).groupBy("split").count()


def _build_interactions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the indexed interactions from the export and the core files, reusing completed stages."""
    return (
        build_combined_interactions(args.config, args.output_dir)
        .groupBy("category")
        .count()
    )


def _update_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Preprocess a directory's reviews together with all feed batches so far, preserving encoded user and item ids."""
    reviews_df = read_reviews(args.data_dir, REQUIRED_INPUT)
    table = TrainingTable(
        args.output_dir,
        reviews_df,
        read_metadata(args.data_dir),
        args.config.preprocessing,
    )
    table.create()
    table.apply(args.feed.read(to_ddl(TABLES["review_feed"])))
    return table.read().groupBy("origin", "is_new").count()


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train user and item embeddings on stored splits."""
    model = ModelFolder(args.output_dir, args.config.model)
    splits_df = args.splits_dir.read()
    if args.model == "towers":
        model.train_neural(splits_df, args.seed)
    else:
        model.train(Holdout(splits_df), args.seed)


def _recommend(spark: SparkSession, args: Namespace) -> None:
    """Write the top unseen items for each training user to the model directory."""
    search_settings = SearchSettings(args.head_items, args.slack)
    ModelFolder(args.model_dir).recommend(
        Holdout(args.splits_dir.read()), args.count, search_settings
    )


def _evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute recall and NDCG for the stored embeddings and for the popularity baseline."""
    settings = args.config.model
    holdout = Holdout(args.splits_dir.read())
    metrics_df = with_expressions(
        ModelFolder(args.model_dir, settings).evaluate(holdout), method="'model'"
    )
    return metrics_df.union(
        with_expressions(
            popularity_metrics(holdout, settings.top_k_eval), method="'popularity'"
        )
    )


def _apply_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a feed batch to the stored interactions, id mappings and user statistics."""
    output = args.output_dir
    interactions = InteractionStore(output)
    mappings = MappingStore(output)
    statistics = UserStatisticsStore(output)
    if args.reviews:
        reviews_df = args.reviews.read(to_ddl(TABLES["reviews"]))
        interactions.create(reviews_df)
        statistics.create(reviews_df)
        mappings.create(id_mappings(reviews_df))
    feed_df = args.feed.read(to_ddl(TABLES["review_feed"]))
    added_counts = (
        mappings.extend(feed_df),
        interactions.merge(feed_df),
        statistics.apply(feed_df),
    )
    return create_report_df(
        spark, [added_counts], "new_ids bigint, new_pairs bigint, new_messages bigint"
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over a directory of Parquet files, resuming from its last checkpoint."""
    _create_stream_job(args, args.source_dir, args.output_dir).start(
        args.interval
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a directory of the standard tables."""
    result_df = queries.discover_queries()[args.name](spark, str(args.data_dir))
    return (
        args.output_dir.publish(f"{args.name}.parquet", result_df)
        if args.output_dir
        else result_df
    )


def _create_loader(spark: SparkSession, args: Namespace) -> CategoryLoader:
    max_age = timedelta(hours=args.max_age_hours)
    return CategoryLoader(
        FolderExport(spark, args.config.source),
        args.config.categories,
        args.cache_dir,
        max_age,
    )


def _create_stream_job(
    args: Namespace, source: Location, output: Location
) -> StreamJob:
    settings = args.config.preprocessing if args.config else PreprocessSettings()
    if args.name == "land":
        return intake.land_review_lines(read_stream(source, "source_lines"), output)
    if args.name == "clean":
        return intake.clean_reviews(read_stream(source, "reviews"), output, settings)
    if args.name == "item-statistics":
        return monitoring.item_rating_statistics(read_stream(source, "reviews"), output)
    feed_df = read_stream(source, "review_feed")
    if args.name in _FEED_MONITORS:
        return _FEED_MONITORS[args.name](feed_df, output)
    if not args.history:
        raise ValueError(f"The stream {args.name} needs --history")
    if args.name == "encode":
        return intake.encode_feed(
            feed_df, MappingStore(args.history).snapshot(), output
        )
    reviews_df = args.history.read(to_ddl(TABLES["reviews"]))
    return monitoring.users_reaching_threshold(
        feed_df, reviews_df, output, settings.min_interactions_per_user
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="reviewmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *path_options: str, with_seed: bool = False
    ) -> Callable[..., Action]:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in path_options:
            subparser.add_argument(option, required=True)
        if with_seed:
            subparser.add_argument(
                "--seed", type=int, default=DEFAULT_SEED, help="default: %(default)s"
            )
        subparser.add_argument(
            "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
        )
        return subparser.add_argument

    row_limit_kwargs = {
        "type": int,
        "help": "rows to keep per category, 0 for all (default: %(default)s)",
    }
    max_age_kwargs = {
        "type": float,
        "default": 24,
        "help": "age from which a copy is stale (default: %(default)s)",
    }

    add_option = add_command("ingest-raw", _ingest_raw, "--config", "--output-dir")
    add_option("--categories", nargs="+", help="default: the configured ones")
    add_option(
        "--sample-size", type=int, help="reviews to keep per category (default: all)"
    )
    add_option(
        "--declared-only",
        action="store_true",
        help="drop the review fields that the schema does not declare",
    )
    add_command("list-categories", _list_categories, "--config")
    add_option = add_command("refresh-cache", _refresh_cache, "--config", "--cache-dir")
    add_option("--max-age-hours", **max_age_kwargs)
    add_option = add_command(
        "category-stats", _category_stats, "--config", "--cache-dir"
    )
    add_option("--max-age-hours", **max_age_kwargs)
    add_option("--categories", nargs="+", help="default: the configured ones")
    add_option = add_command("ingest-core", _ingest_core, "--output-dir")
    add_option("--config", help="gives the defaults of the next two options")
    add_option("--source-dir", help="default: the configured core_source")
    add_option(
        "--categories",
        nargs="+",
        help="default: the configured core_categories, or else all of the source",
    )
    add_option("--max-per-category", default=200_000, **row_limit_kwargs)
    add_option(
        "--combine", action="store_true", help="write one table for all categories"
    )
    add_option = add_command(
        "prepare", _prepare, "--data-dir", "--output-dir", with_seed=True
    )
    add_option(
        "--max-per-category", default=training_data.BALANCED_ROWS, **row_limit_kwargs
    )
    add_command("profile", _profile, "--data-dir", "--output-dir")
    add_option = add_command(
        "preprocess",
        _preprocess,
        "--config",
        "--data-dir",
        "--output-dir",
        with_seed=True,
    )
    add_option("--split", choices=["temporal", "random"], help="default: one table")
    add_command("build-splits", _build_splits, "--config", "--output-dir")
    add_command("build-interactions", _build_interactions, "--config", "--output-dir")
    add_command(
        "update-table",
        _update_table,
        "--config",
        "--data-dir",
        "--feed",
        "--output-dir",
    )
    add_option = add_command(
        "train", _train, "--config", "--splits-dir", "--output-dir", with_seed=True
    )
    add_option("--model", choices=["spectral", "towers"], default="spectral")
    add_option = add_command("recommend", _recommend, "--splits-dir", "--model-dir")
    add_option(
        "--count", type=int, default=100, help="items per user (default: %(default)s)"
    )
    add_option(
        "--slack",
        type=float,
        default=SearchSettings.slack,
        help="1 searches exactly, 0.3 approximately",
    )
    add_option(
        "--head-items",
        type=int,
        default=SearchSettings.head_items,
        help="items that every user is scored on",
    )
    add_command("evaluate", _evaluate, "--config", "--splits-dir", "--model-dir")
    add_option = add_command("apply-feed", _apply_feed, "--feed", "--output-dir")
    add_option(
        "--reviews",
        help="the reviews to start the stored tables from; needed the first time",
    )
    add_option = add_command("stream", _stream, "--source-dir", "--output-dir")
    add_option("name", choices=_STREAMS)
    add_option("--config", help="default: the standard thresholds")
    add_option(
        "--interval",
        help='keep running and look for input this often, such as "1 minute"',
    )
    add_option(
        "--history",
        help="for encode, a job's output folder with mappings; for user-threshold, the reviews",
    )
    add_option = add_command("query", _query, "--data-dir")
    add_option(
        "name",
        choices=sorted(queries.discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    add_option("--output-dir", help="also store the result there")
    return parser
