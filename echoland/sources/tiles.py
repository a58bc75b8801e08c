"""Readers that load typed and all-text tile files into the landed table schemas."""

from collections.abc import Sequence
from functools import partial
from os import PathLike

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from echoland.functions.names import base_name, decoded_path, folder_of
from echoland.kernels.files import (
    check_row_groups,
    list_row_groups,
    read_row_groups,
    read_schemas,
)
from echoland.schemas import TEXT_FIELDS, TEXT_TILE_SCHEMA, WIDE_TILE_SCHEMA
from echoland.sources.listing import repartition_files, relative_path
from echoland.storage.filesystem import escape_glob, qualify_path

_LINEAGE_SCHEMA = "point_id bigint, split string, file_name string"
_ROW_GROUP_SCHEMA = "file_path string, row_group int, first_row bigint, is_whole_file boolean, error string"


def scan_tiles(
    spark: SparkSession, paths: str | Sequence[str], schema_ddl: str = WIDE_TILE_SCHEMA
) -> DataFrame:
    """Read typed tiles from a file, directory or glob, or from a list of these.

    Schemas may differ between tiles: attributes are read as the wider type, and missing columns
    are null.
    """
    paths = [paths] if isinstance(paths, (str, PathLike)) else paths
    return (
        spark.read.schema(schema_ddl)
        .option("recursiveFileLookup", True)
        .parquet(*map(str, paths))
    )


def read_tiles(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read typed tiles like ``scan_tiles``, adding lineage columns to each point.

    Missing lineage values are derived from the path: split is the parent directory's name,
    file_name is the base name, and point_id is a hash of the full path plus the row index.
    """
    tiles = scan_tiles(spark, paths, f"{_LINEAGE_SCHEMA}, {WIDE_TILE_SCHEMA}")
    lineage = _lineage_columns(
        decoded_path(F.col("_metadata.file_path")), F.col("_metadata.row_index")
    )
    return tiles.withColumns(
        {name: F.coalesce(name, derived) for name, derived in lineage.items()}
    )


def read_listed_files(files: DataFrame, root: str, schema_ddl: str) -> DataFrame:
    """Read the listed files as file_path, row_index, error and the columns in ``schema_ddl``.

    Tasks open only the files in the file_path column, however many there are, each with its own
    schema. A file that cannot be fully read, or whose values do not fit the requested types,
    yields a single error row and no data. Missing files are skipped.

    Work is distributed by row group, so a large file is split across tasks. All row groups of a
    file are validated before any is read.
    """
    schema = StructType.fromDDL(
        f"file_path string, row_index bigint, error string, {schema_ddl}"
    )
    qualified_root = qualify_path(files.sparkSession, root)
    row_group_schema = StructType.fromDDL(_ROW_GROUP_SCHEMA)
    list_groups = partial(
        list_row_groups, root=qualified_root, schema=to_arrow_schema(row_group_schema)
    )
    check_groups = partial(
        check_row_groups, root=qualified_root, schema=to_arrow_schema(schema)
    )
    read_groups = partial(
        read_row_groups, root=qualified_root, schema=to_arrow_schema(schema)
    )

    def repartition_row_groups(row_groups: DataFrame) -> DataFrame:
        return repartition_files(row_groups, "row_group").sortWithinPartitions(
            "file_path", "row_group"
        )

    row_groups = repartition_files(files.select("file_path")).mapInArrow(
        list_groups, row_group_schema
    )
    checked_groups = (
        repartition_row_groups(row_groups)
        .mapInArrow(check_groups, row_group_schema)
        .withColumn("error", F.min("error").over(Window.partitionBy("file_path")))
        .where(F.isnull("error") | (F.col("row_group") == 0))
    )
    return repartition_row_groups(checked_groups).mapInArrow(read_groups, schema)


def read_listed_tiles(
    files: DataFrame, root: str, schema_ddl: str = WIDE_TILE_SCHEMA
) -> DataFrame:
    """Read typed tiles like ``read_listed_files``, replacing row_index with lineage columns."""
    df = read_listed_files(files, root, schema_ddl)
    path = F.concat(F.lit(f"{qualify_path(files.sparkSession, root)}/"), "file_path")
    return df.withColumns(_lineage_columns(path, F.col("row_index"))).drop("row_index")


def infer_tile_schema(files: DataFrame, root: str) -> str:
    """Return DDL for the standard typed tile fields plus any extra fields found in the files."""
    read_file_schemas = partial(
        read_schemas, root=qualify_path(files.sparkSession, root)
    )
    schemas_df = (
        repartition_files(files.select("file_path"))
        .mapInArrow(read_file_schemas, "schema binary")
        .distinct()
    )
    file_schemas = (
        pa.ipc.read_schema(pa.py_buffer(row.schema))
        for row in sorted(schemas_df.collect())
    )
    base_schema = StructType.fromDDL(WIDE_TILE_SCHEMA)

    def get_extra_fields(schema: pa.Schema) -> pa.Schema:
        """Return the non-standard fields, using int64 for unsigned types, which Spark lacks."""
        return pa.schema(
            (
                field.with_type(pa.int64())
                if pa.types.is_unsigned_integer(field.type)
                else field
            )
            for field in schema
            if field.name not in base_schema.names
        )

    extra_schema = pa.unify_schemas(
        [pa.schema([]), *map(get_extra_fields, file_schemas)],
        promote_options="permissive",
    )
    return StructType([*base_schema, *from_arrow_schema(extra_schema)]).toDDL()


def read_text_tile(spark: SparkSession, path: str) -> DataFrame:
    """Read one tile, casting its 22 fields to strings. Fails if the file is unreadable."""
    return spark.read.parquet(escape_glob(str(path))).select(
        _row_id(F.lit(str(path)), F.col("_metadata.row_index")).alias("row_id"),
        F.lit(str(path)).alias("file_path"),
        *(F.col(name).cast("string").alias(name) for name in TEXT_FIELDS),
    )


def read_text_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the all-text tiles under ``root``, with file_path relative to it."""
    reader = spark.read.schema(TEXT_TILE_SCHEMA).option("recursiveFileLookup", True)
    path = relative_path(spark, root)
    row_id = _row_id(path, F.col("_metadata.row_index"))
    return reader.parquet(escape_glob(str(root))).select(
        row_id.alias("row_id"), path.alias("file_path"), *TEXT_FIELDS
    )


def _lineage_columns(path: Column, row_index: Column) -> dict[str, Column]:
    return {
        "point_id": _row_id(path, row_index),
        "split": base_name(folder_of(path)),
        "file_name": base_name(path),
    }


def _row_id(path: Column, row_index: Column) -> Column:
    """Return sequential IDs starting at a hash of the path. They are unique within a file."""
    return F.shiftrightunsigned(F.xxhash64(path), 2) + row_index
