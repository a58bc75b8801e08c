"""Jobs to inspect, null-check and ingest tile files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoland.operators import ingest
from echoland.operators.catalog import class_map, count_classes
from echoland.operators.manifests import train_files
from echoland.operators.profiles import count_nulls
from echoland.operators.text_tiles import (
    audit_files,
    cast_fields_to_double,
    count_nulls_by_file,
    prepare_for_training,
)
from echoland.reports import log_rows, save_report
from echoland.schemas import BANDS, TEXT_FIELDS, TEXT_TILE_SCHEMA, TYPED_FIELDS
from echoland.sources.listing import list_files
from echoland.sources.tiles import read_listed_files, read_text_tile, scan_tiles
from echoland.storage.filesystem import join_path
from echoland.storage.scratch import materialize
from echoland.storage.versions import AppendTable

log = logging.getLogger(__name__)

INPUT_VIEW = "input_table"

_PREVIEW_ROWS = 10


def inspect_tiles(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Load typed tiles, log their schema and a preview, and return their class distribution.

    The loaded rows are registered as the temporary view input_table.
    """
    points = scan_tiles(spark, paths).select(
        "xyz", "intensity", "classification", *BANDS
    )
    points.createOrReplaceTempView(INPUT_VIEW)
    log.info("Schema\n%s", points.schema.treeString())
    log_rows(log, "First rows", points.limit(_PREVIEW_ROWS))
    log_rows(log, "Known classes", class_map(spark))
    return count_classes(points)


def check_typed_nulls(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Count the nulls per field of typed tiles, and the rows with at least one null."""
    return count_nulls(scan_tiles(spark, paths), list(TYPED_FIELDS))


def check_text_file(spark: SparkSession, path: str) -> DataFrame:
    """Count the nulls per field of one file after casting. Fails if the file is unreadable."""
    return count_nulls_by_file(read_text_tile(spark, path))


def audit_train_files(
    stored_files: DataFrame, text_points: DataFrame, prefix: str, reports_dir: str
) -> DataFrame:
    """Audit the TRAIN files under a prefix.

    Unreadable files are listed in ``<reports_dir>/unread``, and files with nulls in
    ``<reports_dir>/nulls``.
    """
    prefix_points = text_points.filter(F.col("file_path").startswith(prefix))
    audit = materialize(
        audit_files(train_files(stored_files, prefix), prefix_points), "audit"
    )
    for status, title in (
        ("unread", "files could not be read"),
        ("nulls", "files have nulls"),
    ):
        files = audit.filter(F.col("status") == status).select(
            "file_path", "null_columns"
        )
        save_report(log, title, files, join_path(reports_dir, status), logging.WARNING)
    return audit


def audit_store(
    spark: SparkSession, store: str, reports_dir: str, prefix: str = ""
) -> DataFrame:
    """Recursively audit the string-typed TRAIN files in a store.

    A file with any corruption is reported as unread and does not fail the job.
    """
    stored_files = list_files(spark, store, prefix.rpartition("/")[0])
    files = materialize(train_files(stored_files, prefix), "train-files")
    readable_rows = read_listed_files(files, store, TEXT_TILE_SCHEMA).filter(
        F.isnull("error")
    )
    return audit_train_files(files, readable_rows, prefix, reports_dir)


def prepare_text_tiles(text_points: DataFrame, reports_dir: str) -> DataFrame:
    """Report class and null counts of string-typed rows, and return those valid for training."""
    labels = cast_fields_to_double(text_points, ["classification"])
    class_counts = (
        labels.groupBy("classification").count().sortWithinPartitions("classification")
    )
    save_report(log, "classes", class_counts, join_path(reports_dir, "classes"))
    log_rows(
        log,
        "Nulls per column",
        count_nulls(cast_fields_to_double(text_points), TEXT_FIELDS),
    )
    return prepare_for_training(text_points)


def ingest_tiles(
    points: DataFrame, text_points: DataFrame, output_dir: str
) -> DataFrame:
    """Ingest both layouts into ``<output_dir>/points`` and ``<output_dir>/quarantine``.

    Returns row counts per file. Rows already in a table are skipped, so the job is idempotent and
    can be rerun after an interruption or when new files arrive.
    """
    spark = points.sparkSession
    typed = ingest.validate_typed_rows(points)
    text = ingest.validate_text_points(text_points)
    points_table = AppendTable(spark, join_path(output_dir, "points"))
    quarantine_table = AppendTable(spark, join_path(output_dir, "quarantine"))
    for table, row_filter in (
        (points_table, ingest.accepted),
        (quarantine_table, ingest.rejected),
    ):
        table.append_new(
            row_filter(typed).unionByName(row_filter(text)), ingest.ROW_KEY_COLUMNS
        )
    return ingest.count_ingest_outcomes(points_table.read(), quarantine_table.read())
