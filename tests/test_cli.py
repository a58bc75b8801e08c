"""End-to-end CLI tests, from argument parsing to printed output. Corrupt files are synthetic."""

import csv
import logging
import subprocess
import sys
from contextlib import nullcontext
from pathlib import Path

import pytest

import echoland
from echoland.cli.commands import ANALYSES
from echoland.cli.options import build_parser
from echoland.plans import get_all_queries
from echoland.run_format import METRIC_HEADERS
from tests.support.rows import (
    landscape,
    logged,
    make_point,
    make_text_point,
    write_text_tile,
    write_tiles,
)


@pytest.fixture
def run(spark, capsys, caplog):
    """Run a CLI command in the test Spark session and return each stdout line as a list of tokens."""
    caplog.set_level(logging.INFO, "echoland")

    def run_command(*args) -> list[list[str]]:
        options = build_parser().parse_args(list(map(str, args)))
        options.command(lambda size: nullcontext(spark), options)
        return [line.split() for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.fixture
def typed_tiles(spark, tmp_path) -> Path:
    write_tiles(
        tmp_path,
        [
            make_point(),
            make_point(red=None),
            make_point(classification=6),
            make_point(xyz=[None]),
        ],
    )
    return tmp_path / "train"


@pytest.fixture
def text_store(spark, tmp_path) -> Path:
    store = tmp_path / "store"
    write_text_tile(store / "lot/TRAIN-1.parquet", [make_text_point()])
    write_text_tile(
        store / "lot/a b/train-2.parquet", [make_text_point(z="n/a", blue=None)] * 2
    )
    write_text_tile(store / "lot/VAL-3.parquet", [make_text_point(z="n/a")])
    write_text_tile(store / "other/TRAIN-4.parquet", [make_text_point()])
    return store


@pytest.fixture
def reports(tmp_path) -> tuple:
    return "--reports", tmp_path / "reports"


def test_list_prints_every_query_with_description(run):
    assert set(get_all_queries()) == {
        name for name, *description in run("list") if description[3:]
    }


@pytest.mark.parametrize(
    "arguments",
    [
        "train --tiles t --records r --sampling 1",
        "benchmark --tiles t --records r --shares 0.1 --sizes 8",
        "query no_such_query t",
        "audit",
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments.split())


def test_inspect_prints_summary_and_supports_sql(run, typed_tiles, caplog):
    assert ["2", "Soil", "3", "0.75"] in run("inspect", typed_tiles / "*.parquet")
    assert "xyz: array" in caplog.text and "[0.5, 0.5, 10.0]" in caplog.text
    query = "SELECT count(red) AS reds FROM input_table"
    assert run("inspect", typed_tiles, "--sql", query) == [["reds"], ["3"]]


def test_nulls_counts_null_values_but_not_null_array_elements(run, typed_tiles):
    output = run("nulls", typed_tiles)
    assert ["red", "1", "1", "4"] in output and ["xyz", "0", "1", "4"] in output


def test_check_file_fails_on_unreadable_file(run, text_store):
    output = run("check-file", text_store / "lot/VAL-3.parquet")
    assert ["z", "1", "1", "0", "True"] in [line[1:] for line in output]
    (text_store / "broken.parquet").write_text("not a tile")
    with pytest.raises(Exception, match="broken.parquet"):
        run("check-file", text_store / "broken.parquet")


def test_audit_reports_unreadable_files_and_continues(run, text_store, reports, caplog):
    (text_store / "lot/TRAIN-5.parquet").write_text("not a tile")
    (text_store / "lot/TRAIN-6.parquet").write_text("")
    assert sorted(run("audit", text_store, "--prefix", "lot/", *reports)[1:]) == [
        ["lot/TRAIN-1.parquet", "1", "0", "clean"],
        ["lot/TRAIN-5.parquet", "0", "0", "unread"],
        ["lot/TRAIN-6.parquet", "0", "0", "unread"],
        ["lot/a", "b/train-2.parquet", "2", "4", "blue,z", "nulls"],
    ]
    assert (
        "2 files could not be read" in caplog.text
        and "1 files have nulls" in caplog.text
    )


def test_prepare_logs_counts_before_dropping_rows(run, text_store, reports, caplog):
    header, *rows = run("prepare", text_store, *reports)
    assert len(rows) == 2 and "label" in header and "userdata" not in header
    log_lines = [line.split() for line in caplog.text.splitlines()]
    assert ["2.0", "5"] in log_lines and ["z", "3", "3", "5"] in log_lines


def test_ingest_is_idempotent(run, typed_tiles, text_store, tmp_path):
    args = (
        "--typed",
        typed_tiles,
        "--text",
        text_store,
        "--output",
        tmp_path / "table",
    )
    first_output = sorted(run("ingest", *args))
    assert ["typed", "train/TRAIN-1.parquet", "2", "1", "1", "0"] in first_output
    assert sorted(run("ingest", *args)) == first_output


def test_word_count_writes_pairs_and_reports_totals(run, tmp_path, caplog):
    (tmp_path / "corpus.txt").write_text("The cat saw\n\nthe CAT\r\nI ran")
    (tmp_path / "stop.txt").write_text("the\nRan\n")
    run(
        "word-count",
        tmp_path / "corpus.txt",
        tmp_path / "stop.txt",
        "--output",
        tmp_path / "out",
    )
    output = "".join(part.read_text() for part in tmp_path.glob("out/current/part-*"))
    assert sorted(output.splitlines()) == ["('cat', 2)", "('ran', 1)", "('saw', 1)"]
    assert ["4", "6", "4", "3"] in [line.split() for line in caplog.text.splitlines()]


def test_results_are_collected_and_analysed(run, tmp_path, caplog):
    sweep_dir = tmp_path / "records" / "sweep"
    results_dir = tmp_path / "results"
    sweep_dir.mkdir(parents=True)
    for executors, elapsed_ms in ((16, 1000), (8, 3000)):
        messages = (f"Num Executors:{executors}", "Num Cores: 2", "Percentage: 0.05")
        (sweep_dir / f"{executors}.log").write_text("\n".join(map(logged, messages)))
        (sweep_dir / f"{executors}-stagemetrics.csv").write_text(
            f"elapsedTime\n{elapsed_ms}\n"
        )
    run("results", sweep_dir.parent, "--output", results_dir)
    assert "Found 2 log files and 2 CSV files" in caplog.text
    outputs = {analysis: run("analyse", results_dir, analysis) for analysis in ANALYSES}
    assert [line[-1] for line in outputs["speedup"]] == ["speedup", "1.0", "3.0"]
    assert all(len(lines) > 1 for lines in outputs.values())


def test_train_subprocess_records_metrics_and_saves_reusable_model(run, tmp_path):
    tiles_dir = write_tiles(
        tmp_path / "tiles", landscape({"train": 4, "val": 1, "test": 1})
    )
    event_log_dir = tmp_path / "event-logs"
    model_dir = tmp_path / "model"
    scratch_dir = tmp_path / "shared"
    args = [
        *("train", "--tiles", tiles_dir, "--records", tmp_path, "--model", model_dir),
        *(
            "--master",
            "local[2]",
            "--executors",
            3,
            "--cores",
            2,
            "--scratch",
            scratch_dir,
        ),
        *("--conf", "spark.sql.shuffle.partitions=2"),
    ]
    command = [sys.executable, "-m", "echoland", *map(str, args)]
    subprocess.run(
        command, cwd=Path(echoland.__file__).parents[1], check=True, timeout=300
    )

    metrics_csv = (tmp_path / "Noneperc-1ex-2core-metrics-stagemetrics.csv").read_text()
    [metrics] = csv.DictReader(metrics_csv.splitlines())
    assert tuple(metrics) == METRIC_HEADERS and all(
        value.isdecimal() for value in metrics.values()
    )
    assert int(metrics["executorRunTime"]) > 0 and not list(
        scratch_dir.glob("echoland-*")
    )
    run("results", tmp_path, "--output", tmp_path / "_results")
    header, performance_row = run("analyse", tmp_path / "_results", "performance")
    assert float(performance_row[header.index("cpu_utilization") - len(header)]) > 0
    header, app_totals = run(
        "stage-totals", event_log_dir, "--output", tmp_path / "totals"
    )
    assert int(app_totals[header.index("num_tasks")]) >= int(metrics["numTasks"])

    _, *rows = run("predict", model_dir, f"{tiles_dir}/test", "--show", 100)
    assert (
        len(rows) == 60
        and sum(label == prediction for *_, label, prediction, _ in rows) >= 55
    )
