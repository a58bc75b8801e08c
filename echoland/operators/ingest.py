"""Normalise both tile layouts to one typed schema and tag invalid rows with a rejection reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoland.functions.conditions import all_of
from echoland.functions.grid import coordinates
from echoland.functions.names import tile_path
from echoland.functions.numbers import is_finite
from echoland.operators.filters import filter_without_pushdown
from echoland.operators.text_tiles import cast_fields_to_double
from echoland.schemas import ECHO_ATTRIBUTES, MAX_LABEL, POSITION_COLUMNS

ROW_KEY_COLUMNS = ("source_id", "layout", "file_path")
QUARANTINE_REASONS = ("bad_position", "bad_attribute", "bad_label")

_VALUE_COLUMNS = (*ECHO_ATTRIBUTES, "classification")


def validate_typed_rows(points: DataFrame) -> DataFrame:
    """Convert typed rows to the common schema and add a rejection reason (null if valid)."""
    return _with_rejection_reason(
        points.select(
            F.col("point_id").alias("source_id"),
            F.lit("typed").alias("layout"),
            tile_path().alias("file_path"),
            *(value.alias(axis) for axis, value in coordinates().items()),
            *(F.col(name).cast("double") for name in _VALUE_COLUMNS),
            F.struct("xyz", *_VALUE_COLUMNS).alias("received"),
        )
    )


def validate_text_points(text_points: DataFrame) -> DataFrame:
    """Convert all-text rows to the common schema and add a rejection reason (null if valid)."""
    fields = (*POSITION_COLUMNS, *_VALUE_COLUMNS)
    raw_rows = text_points.select(
        F.col("row_id").alias("source_id"),
        F.lit("text").alias("layout"),
        "file_path",
        *fields,
        F.struct(*fields).alias("received"),
    )
    return _with_rejection_reason(cast_fields_to_double(raw_rows, fields))


def accepted(screened: DataFrame) -> DataFrame:
    """Return the rows that passed validation and can be used for training."""
    return filter_without_pushdown(screened, F.isnull("reason")).select(
        *ROW_KEY_COLUMNS,
        *POSITION_COLUMNS,
        *ECHO_ATTRIBUTES,
        F.col("classification").cast("int"),
    )


def rejected(screened: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with the reason and their raw values as JSON."""
    return filter_without_pushdown(screened, F.isnotnull("reason")).select(
        *ROW_KEY_COLUMNS, "reason", F.to_json("received").alias("received")
    )


def count_ingest_outcomes(
    accepted_rows: DataFrame, rejected_rows: DataFrame
) -> DataFrame:
    """Count accepted rows per file, and rejected rows per file and reason."""
    file_keys = ("layout", "file_path")
    reason = F.col("reason")
    return (
        accepted_rows.select(*file_keys)
        .unionByName(rejected_rows.select(*file_keys, reason), allowMissingColumns=True)
        .groupBy(*file_keys)
        .agg(
            F.count_if(reason.isNull()).alias("accepted"),
            *(F.count_if(reason == name).alias(name) for name in QUARANTINE_REASONS),
        )
    )


def _with_rejection_reason(df: DataFrame) -> DataFrame:
    label = F.col("classification")
    checks = (
        all_of(is_finite(F.col(name)) for name in POSITION_COLUMNS),
        all_of(is_finite(F.col(name)) for name in ECHO_ATTRIBUTES),
        label.between(0, MAX_LABEL) & (label == F.rint(label)),
    )
    failures = (
        F.when(~passed.eqNullSafe(True), name)
        for name, passed in zip(QUARANTINE_REASONS, checks)
    )
    return df.withColumn("reason", F.coalesce(*failures))
