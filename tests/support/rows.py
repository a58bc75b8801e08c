"""Factories for test rows and tables with realistic defaults. All values are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from echoland.schemas import TABLE_SCHEMAS, TEXT_FIELDS, TYPED_FIELDS

MARCH = datetime(2024, 3, 1, tzinfo=UTC)
JUNE = datetime(2024, 6, 1, tzinfo=UTC)


def make_point(x=0.5, y=0.5, z=10.0, **overrides) -> dict:
    defaults = dict.fromkeys(TYPED_FIELDS, 0) | {
        "split": "train",
        "file_name": "TRAIN-1.parquet",
        "xyz": [x, y, z],
        "classification": 2,
        "intensity": 500,
        "returnnumber": 1,
        "numberofreturns": 1,
        "red": 100,
        "green": 50,
        "blue": 25,
        "infrared": 200,
        "gpstime": 393_300_000.0,
        "landed_at": MARCH,
    }
    return defaults | overrides


def make_text_point(file_path="text/TRAIN-1.parquet", **overrides) -> dict:
    return {"file_path": file_path} | dict.fromkeys(TEXT_FIELDS, "2.000") | overrides


def make_task(task_id: int, **overrides) -> dict:
    defaults = {
        "app_id": "app-1",
        "task_id": task_id,
        "stage_no": 0,
        "status": "SUCCESS",
        "launched_at": MARCH,
        "finished_at": MARCH + timedelta(seconds=1),
        "run_ms": 1000,
    }
    return defaults | overrides


def logged(message: str, level="INFO", origin="__main__:<module>:12") -> str:
    return f"2024-03-01 10:00:00.000 | {level:<8} | {origin} - {message}"


def make_log_lines(file_path: str, lines: list[str]) -> list[dict]:
    return with_sequential_ids(
        [{"file_path": file_path, "line_text": line} for line in lines], "line_no"
    )


def with_sequential_ids(
    rows: list[dict], column="point_id", start=1, step=1
) -> list[dict]:
    return [{column: start + index * step} | row for index, row in enumerate(rows)]


def landscape(
    files_per_split: dict[str, int], points_per_file=60, seed=1
) -> list[dict]:
    """Generate tiles of ground, tree and building points, separable by height and colour."""
    class_profiles = {
        2: (0.0, 9_000, 9_500),
        5: (15.0, 4_000, 20_000),
        6: (7.0, 15_000, 11_000),
    }
    rng, rows = random.Random(seed), []
    tiles = [
        (split, file_no)
        for split, count in files_per_split.items()
        for file_no in range(count)
    ]
    for tile_index, (split, file_no) in enumerate(rng.sample(tiles, len(tiles))):
        for _ in range(points_per_file):
            class_code = rng.choice([2, 2, 5, 6])
            height, red, infrared = class_profiles[class_code]
            row = make_point(
                round(10 * tile_index + rng.uniform(0, 9.9), 2),
                round(rng.uniform(0, 9.9), 2),
                round(100 + height + rng.random() / 4, 2),
                split=split,
                file_name=f"{split.upper()}-{file_no}.parquet",
                classification=class_code,
                red=red + rng.randrange(1000),
                infrared=infrared + rng.randrange(1000),
            )
            rows.append(row)
    return with_sequential_ids(rows)


def make_manifest(points: list[dict]) -> list[dict]:
    files = sorted({(row["split"], row["file_name"]) for row in points})
    lines = [
        {"split": split, "line_text": f"2024-03-01 10:00 7 {name}"}
        for split, name in files
    ]
    return with_sequential_ids(lines, "line_id")


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_points_df(spark: SparkSession, points: list[dict]) -> DataFrame:
    return make_df(spark, "lidar_points", with_sequential_ids(points))


def write_parquet(table: pa.Table, path: Path) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
    return str(path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        write_parquet(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_tiles(root: Path, points: list[dict]) -> str:
    """Write one Parquet file per tile in the raw scanner format, plus a manifest per split."""
    for split, name in sorted({(row["split"], row["file_name"]) for row in points}):
        rows = [
            row for row in points if (row["split"], row["file_name"]) == (split, name)
        ]
        tile = make_arrow_table("lidar_points", rows).select(list(TYPED_FIELDS))
        columns = [
            field if field == "xyz" else field.capitalize() for field in TYPED_FIELDS
        ]
        write_parquet(tile.rename_columns(columns), root / split / name)
        with open(root / f"{split}_files.txt", "a") as manifest:
            manifest.write(f"2024-03-01 10:00:00 {len(rows)} {name}\n")
    return str(root)


def write_text_tile(path: Path, rows: list[dict]) -> str:
    return write_parquet(
        make_arrow_table("text_points", rows).select(list(TEXT_FIELDS)), path
    )


def write_partially_corrupt_parquet(table: pa.Table, path: Path) -> None:
    """Write a file with a valid footer and first row group but a corrupt second row group."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path, row_group_size=len(table) // 2)
    with open(path, "r+b") as parquet_file:
        parquet_file.seek(
            pq.read_metadata(path).row_group(1).column(0).data_page_offset
        )
        parquet_file.write(b"\xff" * 30)
