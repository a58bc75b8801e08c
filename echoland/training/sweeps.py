"""Training sweeps over sample fractions and cluster sizes. A failed run does not abort a sweep."""

import logging
import math
import os
import subprocess
import sys
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import replace
from itertools import product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from echoland.literals import literal_table
from echoland.operators.manifests import choose_files
from echoland.schemas import SPLITS
from echoland.session import ClusterSettings, await_executors, is_local
from echoland.sources.stores import StoredSample, TileStore
from echoland.storage.exports import read_parquet_export
from echoland.storage.filesystem import join_path
from echoland.storage.scratch import materialize, get_scratch_root
from echoland.training.job import RunOutcome, TrainingRun, run_training

log = logging.getLogger(__name__)

SWEEP_PERCENTS = (1, 2, 5, 10)

SessionFactory = Callable[[ClusterSettings], AbstractContextManager[SparkSession]]
Trial = tuple[TrainingRun, RunOutcome | None]

_TIMING_COLUMNS = ("time_features", "time_fit", "time_final")
_STAGE_METRIC_COLUMNS = ("num_stages", "num_tasks", "elapsed_time")
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def try_training_run(
    spark: SparkSession, store: TileStore, output_path: str, run: TrainingRun
) -> RunOutcome | None:
    """Run training, writing records to a directory per fraction. On failure, log and return None."""
    try:
        return run_training(
            spark, store, join_path(output_path, f"{run.share}perc"), run
        )
    except Exception:
        log.exception("Run %s failed", run.record_name)
        return None


def sweep_sample_percents(
    spark: SparkSession,
    store: TileStore,
    output_path: str,
    percents: Sequence[int] = SWEEP_PERCENTS,
) -> DataFrame:
    """Train and evaluate on each percentage of the files in turn. Failed runs have null metrics.

    The samples are nested, so the store is read only once, for the largest sample.
    """
    runs = [
        TrainingRun(percent / 100, ClusterSettings.of(spark)) for percent in percents
    ]
    try:
        largest_sample = choose_files(
            store.manifest_lines(spark, SPLITS), max(percents) / 100
        )
        store = StoredSample.of(store, materialize(largest_sample, "chosen-files"))
    except Exception:
        log.exception("The largest sample cannot be read, so each run tries its own")
    outcomes = [try_training_run(spark, store, output_path, run) for run in runs]

    def build_row(percent: int, outcome: RunOutcome | None, split: str) -> tuple:
        if outcome is None:
            return percent, split, None, None, None, None
        score = outcome.scores[split]
        return (
            percent,
            split,
            score.files,
            score.points,
            score.usable_points,
            score.accuracy,
        )

    return literal_table(
        spark,
        (
            build_row(*result, split)
            for result, split in product(zip(percents, outcomes), SPLITS)
        ),
        "percent int, split string, files bigint, points bigint, usable_points bigint, "
        "accuracy double",
    )


def benchmark_cluster_sizes(
    session_factory: SessionFactory,
    store: TileStore,
    output_path: str,
    fractions: Sequence[float | None],
    cluster_sizes: Sequence[ClusterSettings],
) -> list[Trial]:
    """Train sequentially on each sample fraction and cluster size, using one session per size.

    Run records report the resources actually allocated. If a session gets no executors, its runs fail.
    """
    trials: list[Trial] = []
    for size in cluster_sizes:
        with session_factory(size) as spark:
            try:
                await_executors(spark)
            except TimeoutError:
                log.exception(
                    "No run of size %sx%s can start", size.executors, size.cores
                )
                trials += [
                    (TrainingRun(fraction, size), None) for fraction in fractions
                ]
                continue
            runs = [
                TrainingRun(fraction, ClusterSettings.of(spark))
                for fraction in fractions
            ]
            trials += [
                (run, try_training_run(spark, store, output_path, run)) for run in runs
            ]
    return trials


def build_trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return each run's timings, stage metrics and speedup over its fraction's first successful run."""
    baseline_seconds: dict[float | None, float] = {}

    def build_row(run: TrainingRun, outcome: RunOutcome | None) -> tuple:
        run_fields = (
            run.share,
            run.cluster.executors,
            run.cluster.cores,
            outcome is not None,
        )
        if outcome is None:
            return *run_fields, *[None] * (
                len(_TIMING_COLUMNS) + len(_STAGE_METRIC_COLUMNS) + 3
            )
        seconds = outcome.step_seconds["time_final"]
        return (
            *run_fields,
            outcome.scores["train"].usable_points,
            outcome.scores["test"].accuracy,
            *(outcome.step_seconds[step] for step in _TIMING_COLUMNS),
            *(outcome.totals.get(metric) for metric in _STAGE_METRIC_COLUMNS),
            baseline_seconds.setdefault(run.share, seconds) / seconds,
        )

    return literal_table(
        spark,
        [build_row(*trial) for trial in trials],
        "percentage double, num_executors int, num_cores int, concluded boolean, "
        "train_points bigint, test_accuracy double, "
        + "".join(f"{step} double, " for step in _TIMING_COLUMNS)
        + "".join(f"{metric} bigint, " for metric in _STAGE_METRIC_COLUMNS)
        + "speedup double",
    )


def derive_cluster_sizes(spark: SparkSession) -> list[ClusterSettings]:
    """Return the distinct cluster sizes for a quarter, half and all of the application's cores."""
    await_executors(spark)
    full_cluster = ClusterSettings.of(spark)

    def scale_down(divisor: int) -> ClusterSettings:
        total_cores = max(1, full_cluster.executors * full_cluster.cores // divisor)
        executors = math.ceil(total_cores / full_cluster.cores)
        return replace(
            full_cluster, executors=executors, cores=total_cores // executors
        )

    return list(dict.fromkeys(map(scale_down, (4, 2, 1))))


def benchmark_in_subprocess(
    spark: SparkSession,
    tables_path: str,
    output_path: str,
    fractions: Sequence[float],
    cluster_sizes: Sequence[ClusterSettings],
) -> DataFrame:
    """Benchmark training on the ingested tables and return the trial table.

    Each cluster size gets a new application on the same master. A running application cannot be
    resized and a process can host only one, so the benchmark command runs in a subprocess.
    """
    trials_path = join_path(output_path, "trials")
    current_cluster = ClusterSettings.of(spark)
    options = {
        "--tables": [tables_path],
        "--records": [output_path],
        "--save": [trials_path],
        "--scratch": [get_scratch_root(spark)],
        "--master": ["local" if is_local(spark) else spark.sparkContext.master],
        "--conf": [
            f"{_SHUFFLE_PARTITIONS_KEY}={spark.conf.get(_SHUFFLE_PARTITIONS_KEY)}"
        ],
        "--shares": fractions,
        "--sizes": [f"{size.executors}x{size.cores}" for size in cluster_sizes],
        "--executor-memory": [current_cluster.executor_memory],
        "--driver-memory": [current_cluster.driver_memory],
    }
    command = [sys.executable, "-m", "echoland", "benchmark", "--quiet"]
    for option, values in options.items():
        if None not in values:
            command += [option, *map(str, values)]
    # Drop the Py4J gateway variables so the subprocess starts its own JVM.
    environment = {
        key: value for key, value in os.environ.items() if "PYSPARK_GATEWAY" not in key
    }
    environment["PYTHONPATH"] = os.pathsep.join(
        [str(Path(__file__).parents[2]), *sys.path]
    )
    subprocess.run(command, env=environment, stdout=subprocess.DEVNULL, check=True)
    return read_parquet_export(spark, trials_path)
