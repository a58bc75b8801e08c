"""Run a CLI command in its own Spark session."""

import logging
from argparse import Namespace
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession

from echoland.cli.options import build_parser
from echoland.kernels.files import resolve_filesystem
from echoland.session import ClusterSettings, build_session, event_log_conf
from echoland.storage import scratch
from echoland.storage.filesystem import join_path


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("echoland").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    options.command(partial(open_session, options), options)
    return 0


@contextmanager
def open_session(options: Namespace, size: ClusterSettings) -> Iterator[SparkSession]:
    """Yield a session of the given cluster size. On exit, delete its scratch tables and stop it."""
    conf = {}
    if event_log_dir := _get_event_log_dir(options):
        filesystem, path = resolve_filesystem(event_log_dir)
        filesystem.create_dir(path)
        conf = event_log_conf(event_log_dir)
    if options.scratch:
        conf[scratch.CHECKPOINT_DIR_KEY] = options.scratch
    conf.update(options.conf)
    master = options.master
    if master == "local" and size.cores:
        master = f"local[{(size.executors or 1) * size.cores}]"
    spark = build_session(f"echoland {options.name}", master, size, conf)
    try:
        yield spark
    finally:
        scratch.cleanup_scratch(spark)
        spark.stop()


def _get_event_log_dir(options: Namespace) -> str | None:
    """Return the event log directory, if any. Training runs always need one for stage metrics."""
    if options.event_logs or not options.is_measured:
        return options.event_logs
    return join_path(options.records, "event-logs")
