"""CLI command handlers. Each handler's docstring is used as its help text."""

from argparse import Namespace
from ast import literal_eval
from collections.abc import Callable
from dataclasses import replace
from functools import wraps
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from echoland.jobs import corpus, runs, tiles
from echoland.jobs.retile import retile_files
from echoland.operators import run_analysis
from echoland.operators.features import derive_features
from echoland.plans import TOPICS, get_all_queries
from echoland.reports import format_rows
from echoland.schemas import POSITION_COLUMNS
from echoland.session import ClusterSettings, await_executors
from echoland.sources.event_log import read_events, task_records
from echoland.sources.stores import LandedTiles, TileFiles, TileStore
from echoland.sources.tiles import read_text_tiles, read_tiles
from echoland.storage.exports import export_parquet, read_parquet_export
from echoland.training import sweeps
from echoland.training.job import TrainingRun, run_training, score_table
from echoland.training.saved_models import load_model, save_model

Command = Callable[[sweeps.SessionFactory, Namespace], None]

ANALYSES = {
    "performance": run_analysis.derive_performance,
    "speedup": run_analysis.speedups,
    "fastest": run_analysis.fastest_runs,
    "ranking": run_analysis.rank_settings,
    "steps": run_analysis.step_times,
    "nodes": run_analysis.node_times,
    "model": run_analysis.fit_time_model,
}


def _with_spark_session(job: Callable[[SparkSession, Namespace], DataFrame]) -> Command:
    """Wrap a job to run in a session sized from the CLI options and print its result."""

    @wraps(job)
    def wrapper(session_of_size: sweeps.SessionFactory, options: Namespace) -> None:
        with session_of_size(_get_cluster_settings(options)) as spark:
            _print_rows(job(spark, options), options)

    return wrapper


def list_queries(session_of_size: sweeps.SessionFactory, options: Namespace) -> None:
    """List the named queries."""
    for topic in TOPICS:
        print(topic)
        for name, query_fn in get_all_queries([topic]).items():
            print(f"  {name:<28}{query_fn.__doc__}")


def query(session_of_size: sweeps.SessionFactory, options: Namespace) -> None:
    """Run a named query on the landed tables."""
    query_fn = get_all_queries()[options.query]
    parameters = {name: _parse_literal_or_string(value) for name, value in options.set}
    # The default output is a scratch directory, which is deleted when the command exits.
    if "output" in signature(query_fn).parameters.keys() - parameters.keys():
        raise SystemExit(
            f"{options.query} writes files: say where with --set output=FOLDER"
        )
    with session_of_size(_get_cluster_settings(options)) as spark:
        _print_rows(query_fn(spark, options.tables, **parameters), options)


@_with_spark_session
def train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train and evaluate the classifier on the listed tiles, and write the run records."""
    run_factory = TrainingRun.deep if options.deep else TrainingRun
    run = run_factory(
        options.sampling, ClusterSettings.of(spark), skip_unusable=not options.strict
    )
    result = run_training(spark, _create_tile_store(options), options.records, run)
    if options.model:
        save_model(spark, result.model, options.model)
    return score_table(spark, result)


@_with_spark_session
def sweep(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train and evaluate sequentially on increasingly large samples of the tile files."""
    return sweeps.sweep_sample_percents(
        spark, _create_tile_store(options), options.records, options.percents
    )


def benchmark(session_of_size: sweeps.SessionFactory, options: Namespace) -> None:
    """Time the training job for each sampling fraction, in a new application per cluster size."""
    base_settings = _get_cluster_settings(options)
    sizes = [
        replace(base_settings, executors=executors, cores=cores)
        for executors, cores in options.sizes
    ]
    trials = sweeps.benchmark_cluster_sizes(
        session_of_size,
        _create_tile_store(options),
        options.records,
        options.shares,
        sizes,
    )
    with session_of_size(replace(base_settings, executors=1, cores=1)) as spark:
        await_executors(spark)
        _print_rows(sweeps.build_trial_table(spark, trials), options)


@_with_spark_session
def predict(spark: SparkSession, options: Namespace) -> DataFrame:
    """Classify the points of typed tiles with a saved model."""
    features = derive_features(read_tiles(spark, options.tiles), keep=["file_name"])
    predictions = load_model(spark, options.model).predict(features)
    return predictions.select(
        "file_name", *POSITION_COLUMNS, "classification", "prediction", "confidence"
    )


@_with_spark_session
def inspect(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the schema, first rows and class distribution of typed tiles."""
    class_distribution = tiles.inspect_tiles(spark, options.tiles)
    return spark.sql(options.sql) if options.sql else class_distribution


@_with_spark_session
def nulls(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count the nulls in each column of typed tiles."""
    return tiles.check_typed_nulls(spark, options.tiles)


@_with_spark_session
def check_file(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count the missing and unparseable values in one all-text tile."""
    return tiles.check_text_file(spark, options.file)


@_with_spark_session
def audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Check every all-text TRAIN file in a store for missing and unparseable values."""
    return tiles.audit_store(spark, options.store, options.reports, options.prefix)


@_with_spark_session
def prepare(spark: SparkSession, options: Namespace) -> DataFrame:
    """Convert all-text tiles to numeric rows with no missing values."""
    return tiles.prepare_text_tiles(
        read_text_tiles(spark, options.folder), options.reports
    )


@_with_spark_session
def ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load typed and all-text tiles into one typed table, and quarantine invalid rows."""
    typed_df = read_tiles(spark, options.typed)
    text_df = read_text_tiles(spark, options.text)
    return tiles.ingest_tiles(typed_df, text_df, options.output)


@_with_spark_session
def retile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Repartition typed tiles into a store of 100 m blocks with margins."""
    return retile_files(spark, options.tiles, options.output)


@_with_spark_session
def word_count(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count the words in text files, excluding stop words."""
    return corpus.count_text_files(
        spark, options.corpus, options.stop_words, options.output
    )


@_with_spark_session
def results(spark: SparkSession, options: Namespace) -> DataFrame:
    """Collect the logs and metrics of training runs into one CSV table."""
    return runs.collect_results(spark, options.records, options.output)


@_with_spark_session
def analyse(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compare the runs in a collected results table."""
    return ANALYSES[options.analysis](runs.read_results(spark, options.results))


@_with_spark_session
def stage_totals(spark: SparkSession, options: Namespace) -> DataFrame:
    """Aggregate task metrics per application from Spark event logs."""
    return runs.save_stage_totals(
        task_records(read_events(spark, options.logs)), options.output
    )


def _print_rows(df: DataFrame, options: Namespace) -> None:
    if options.save:
        export_parquet(df, options.save)
        df = read_parquet_export(df.sparkSession, options.save)
    print(format_rows(df, options.show))


def _get_cluster_settings(options: Namespace) -> ClusterSettings:
    memory = options.executor_memory, options.driver_memory
    return ClusterSettings(options.executors, options.cores, *memory)


def _create_tile_store(options: Namespace) -> TileStore:
    if options.tables:
        return LandedTiles(options.tables)
    return TileFiles(
        options.manifests or options.tiles, options.tiles, options.skip_unreadable
    )


def _parse_literal_or_string(text: str) -> object:
    try:
        return literal_eval(text)
    except (SyntaxError, ValueError):
        return text
