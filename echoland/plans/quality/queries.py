"""Data quality checks for typed and text tiles, and ingestion of valid rows."""

from pyspark.sql import DataFrame, SparkSession

from echoland.jobs import tiles
from echoland.operators import flaws, flights, text_tiles
from echoland.operators.features import filter_valid_positions
from echoland.operators.profiles import describe_columns
from echoland.schemas import BANDS, POSITION_COLUMNS
from echoland.sources.tables import read_points, read_table, table_path
from echoland.storage.filesystem import escape_glob
from echoland.storage.scratch import new_scratch_path


def point_null_check(spark: SparkSession, tables: str) -> DataFrame:
    """Count nulls per field in the typed tiles, and the rows containing any null."""
    return tiles.check_typed_nulls(
        spark, escape_glob(table_path(tables, "lidar_points"))
    )


def vector_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise position, intensity and the four bands over points that have all eight values."""
    measurement_cols = ["intensity", *BANDS]
    complete_df = filter_valid_positions(read_points(spark, tables)).dropna(
        subset=measurement_cols
    )
    return describe_columns(
        complete_df, (*POSITION_COLUMNS, *measurement_cols)
    ).withColumnRenamed("value_count", "points")


def cast_text_points(spark: SparkSession, tables: str) -> DataFrame:
    """Cast the text tile fields to double. Non-numeric values become null."""
    return text_tiles.cast_fields_to_double(_read_text_points(spark, tables))


def file_null_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report each text tile's row count and per-field null and NaN counts after casting."""
    return text_tiles.count_nulls_by_file(_read_text_points(spark, tables))


def train_files_null_audit(
    spark: SparkSession, tables: str, prefix: str = "text/", output: str | None = None
) -> DataFrame:
    """Report whether each TRAIN file under a prefix is clean, has nulls or could not be read."""
    files_df = read_table(spark, tables, "stored_files")
    text_df = _read_text_points(spark, tables)
    return tiles.audit_train_files(
        files_df, text_df, prefix, output or new_scratch_path(spark, "audit")
    )


def text_tile_preparation(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Convert text tiles to complete, labelled numeric rows without scanner metadata."""
    reports_dir = output or new_scratch_path(spark, "reports")
    return tiles.prepare_text_tiles(_read_text_points(spark, tables), reports_dir)


def describe_text_points(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each field's count, mean, standard deviation and range over complete text rows."""
    return text_tiles.describe_fields(_read_text_points(spark, tables))


def tile_ingest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest both tile formats into one typed table, quarantine bad rows and report per file."""
    return tiles.ingest_tiles(
        read_points(spark, tables),
        _read_text_points(spark, tables),
        output or new_scratch_path(spark, "ingest"),
    )


def pulse_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit each flight line for laser pulses with inconsistent, duplicate or missing returns."""
    return flights.audit_pulses(read_points(spark, tables))


def repeated_points(spark: SparkSession, tables: str) -> DataFrame:
    """Count each tile file's duplicate points, which inflate its density."""
    return flaws.count_duplicate_points(read_points(spark, tables))


def stray_points(spark: SparkSession, tables: str) -> DataFrame:
    """Find isolated points. A below-ground outlier biases every height in its cell."""
    return flaws.find_isolated_points(read_points(spark, tables))


def flight_line_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Measure elevation offsets between each flight line and the lines that overlap it."""
    return flaws.compare_flight_lines(read_points(spark, tables))


def split_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Measure each held-out tile's 5 m cell overlap with train. Such leakage inflates accuracy."""
    return flaws.measure_train_overlap(read_points(spark, tables))


def _read_text_points(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "text_points")
