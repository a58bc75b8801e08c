"""Streaming results match batch results regardless of arrival order, failures and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from echoland.operators.features import derive_features
from echoland.plans.streams import queries
from echoland.storage.versions import AppendTable, VersionedFolder
from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import (
    with_sequential_ids,
    make_text_point,
    write_parquet,
    write_tables,
)

SOURCE_TABLES = {
    "stream_class_counts": "lidar_points",
    "stream_cell_stats": "lidar_points",
    "stream_hourly_capture": "lidar_points",
    "stream_null_audit": "text_points",
    "stream_word_count": "documents",
    "stream_run_progress": "run_log_lines",
    "stream_task_totals": "task_records",
}


@pytest.fixture
def run_through_a_stop(spark, tmp_path, monkeypatch):
    """Stream a table's shuffled rows as three files, injecting a failure during the second.

    The failure occurs after the micro-batch's first write but before the checkpoint commit.
    """
    original_publish = VersionedFolder.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise ConnectionError("executor lost")

    def run(query, tables_dir: str, source_table: str):
        rows = pq.read_table(f"{tables_dir}/{source_table}.parquet")
        landing_dir = tmp_path / "landed"
        shuffled_indices = random.Random(2).sample(range(len(rows)), len(rows))

        def ingest_part(part: int):
            write_parquet(
                rows.take(shuffled_indices[part::3]),
                landing_dir / f"{source_table}.parquet/{part}.parquet",
            )
            return query(spark, str(landing_dir), str(tmp_path / "output"))

        for stop_words_path in Path(tables_dir).glob("stop_words.parquet"):
            write_parquet(
                pq.read_table(stop_words_path), landing_dir / stop_words_path.name
            )
        ingest_part(0)
        with monkeypatch.context() as patch:
            patch.setattr(VersionedFolder, "publish", publish_then_fail)
            with pytest.raises(StreamingQueryException, match="executor lost"):
                ingest_part(1)
        return ingest_part(2)

    return run


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_stream_processes_rows_exactly_once_across_restart(
    run_through_a_stop, awkward_tables, name
):
    actual_df = run_through_a_stop(
        getattr(queries, name), awkward_tables, SOURCE_TABLES[name]
    )
    assert_same_rows(actual_df, run_sql(awkward_tables, "FROM ${" + name + "}"))


def test_null_audit_casts_valid_rows_and_quarantines_invalid_rows_unchanged(
    spark, tmp_path
):
    rows = with_sequential_ids(
        [
            make_text_point(z="NaN"),
            make_text_point(z=" n/a"),
            make_text_point(z="+3e0"),
        ],
        "row_id",
    )
    tables_dir = write_tables(tmp_path, text_points=rows)
    queries.stream_null_audit(spark, tables_dir, str(tmp_path / "out"))
    clean_df, quarantine_df = (
        AppendTable(spark, tmp_path / "out" / table_name)
        .read()
        .select("row_id", "x", "z")
        for table_name in ("clean", "quarantine")
    )
    assert_same_rows(clean_df, [(1, 2.0, float("nan")), (3, 2.0, 3.0)])
    assert_same_rows(quarantine_df, [(2, "2.000", " n/a")])


@pytest.mark.parametrize("name", ["stream_class_counts", "stream_null_audit"])
def test_stream_returns_empty_result_for_empty_source(spark, tmp_path, name):
    (tmp_path / f"{SOURCE_TABLES[name]}.parquet").mkdir()
    assert getattr(queries, name)(spark, str(tmp_path)).isEmpty()
