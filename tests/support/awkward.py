"""Small tables that are mostly edge cases. All rows, including corrupt ones, are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

from echoland.run_format import METRIC_HEADERS, STEP_LABELS
from echoland.schemas import BANDS, SPLITS, TEXT_FIELDS, TYPED_FIELDS
from tests.support.rows import (
    JUNE,
    MARCH,
    make_log_lines,
    logged,
    with_sequential_ids,
    make_point,
    make_task,
    make_text_point,
    write_tables,
)

INVALID_POSITIONS = [
    *(
        None,
        [],
        [1.0],
        [1.0, 1.0],
        [None, 1.0, 2.0],
        [1.0, None, 2.0],
        [None, None, 7.0],
    ),
    *(
        [nan, 1.0, 3.0],
        [1.0, inf, 3.0],
        [1.0, 1.0, -inf],
        [77.0, 77.0, nan],
        [1.0, 1.0, 9.0, nan],
    ),
]
NUMERIC_STRING_CASES = [
    *(
        "2",
        " 2.000",
        "2.000  ",
        "+2e0",
        "-0",
        ".5",
        "5.",
        "1E-3",
        "2.5",
        "100",
        "-1",
        "99",
    ),
    *("NaN", "nan", " NAN ", "inf", "-Inf", "+INFINITY", "-Infinity"),
    *(None, "", " ", "n/a", "12,500", "3.1.4", "−2", "٢", "1d", "2f", "0x1p3", "1_0"),
    *(
        "\t2",
        "2\n",
        "1 2",
        "--2",
        "+",
        ".",
        "e5",
        "1e",
        "1/2",
        "-nan",
        "infinit",
        "9" * 3000 + "x",
    ),
]
TEXT_FILES = [
    *(
        "TRAIN-1.parquet",
        "deep/er/train-2.parquet",
        "old train.txt",
        "relevé.TRAIN",
        "TRAIN",
    ),
    *("TRAIN_3.parquet", "TRAINING.parquet", "éTRAIN.parquet", "TRAIN٣", "2TRAIN"),
    *("\U0001d400TRAIN.parquet", "TRAİN.parquet", "TRAIN/VAL-1.parquet"),
]
MANIFEST_LINES = [
    *(
        "",
        " \t",
        "PRE train/",
        "notes.parquet",
        "A-1.PARQUET",
        "TRAIN-1.txt",
        "A-1.parquet.crc",
    ),
    *(
        "A-1_parquet",
        "TRAIN-0.parquet is late",
        "copy of TRAIN-1.parquet",
        "x TRAIN-2.parquet",
    ),
    *(
        "1\tTRAIN-0.parquet\r",
        "2 TRAIN-0.parquet  ",
        "3\x0bVAL-0.parquet",
        "4 TEST-1.parquet\f",
    ),
    "5 GONE-9.parquet",
]
TEXTS = [
    *(
        None,
        "",
        "\n",
        "a",
        "the and THE",
        "one\rtwo\r\nthree\n\nfour\n",
        "\r\r\n\n",
        "last\r",
    ),
    "The cat-a I saw 2X, the CAT's café naïve straße",
    "İstanbul MİT Kelvin \U0001f332 é upper padded",
    "tie knot " * 2500,
]


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    logs, metrics = _generate_runs(rng)
    stored_paths = [f"text/{name}" for name in (*TEXT_FILES, "empty TRAIN.parquet")] + [
        *(
            "TRAIN",
            "train/TRAIN-0.parquet",
            "train/A-1.parquet.crc",
            "train/deep/X.parquet",
        ),
        *("val/VAL-0.parquet", "val/notes.txt", "test.parquet", "Test/TEST-1.parquet"),
    ]
    lines = [
        {"split": split, "line_text": line}
        for split in SPLITS
        for line in MANIFEST_LINES
    ]
    documents = [
        {"text": text, "source": rng.choice(["a", "A", None])} for text in TEXTS * 2
    ]
    documents += [{"text": None, "source": "mute"}, {"text": "the", "source": "terse"}]
    return write_tables(
        folder,
        lidar_points=_generate_points(rng),
        text_points=_generate_text_points(rng),
        stored_files=[
            {"file_path": path, "size_bytes": size, "modified_at": MARCH}
            for size, path in enumerate(stored_paths)
        ],
        manifest_lines=with_sequential_ids(lines, "line_id"),
        run_log_lines=logs,
        metric_files=metrics,
        task_records=_generate_tasks(rng),
        documents=with_sequential_ids(documents, "doc_id"),
        stop_words=[
            {"line_text": word}
            for word in ("the", "the", "and", "", "UPPER", " padded")
        ],
    )


def _generate_points(rng: random.Random) -> list[dict]:
    """Generate points near the origin and a distant block corner, with a third in one cell."""
    may = datetime(2024, 5, 1, tzinfo=UTC)
    week_before_june_gps = JUNE.timestamp() - 1_315_964_800 - 604_800

    def make_random_point(xyz: list | None) -> dict:
        split = rng.choice(["train", "train", "train", "val", "test", "Train"])
        row = make_point(
            xyz=xyz,
            split=split,
            file_name=f"{split.upper()}-{rng.randrange(3)}.parquet",
            classification=rng.choice(
                [2, 5, 5, 5, 6, 6, 6, rng.choice([-1, 0, 3, 9, 67, 162])]
            ),
            intensity=rng.randrange(32768),
            returnnumber=rng.randrange(4),
            numberofreturns=rng.randrange(4),
            pointsourceid=rng.randrange(3),
            gpstime=rng.choice(
                [
                    0,
                    -5,
                    0.5,
                    2e9,
                    nan,
                    inf,
                    week_before_june_gps,
                    week_before_june_gps - 0.1,
                ]
            ),
            landed_at=rng.choice(
                [MARCH, MARCH, may - timedelta(microseconds=1), may, JUNE]
            ),
            **{band: rng.choice([0, 32767, rng.randrange(32768)]) for band in BANDS},
        )
        return row | {name: None for name in TYPED_FIELDS if rng.random() < 0.02}

    def make_patch(
        east: float, north: float, base_z: float, count: int
    ) -> list[list[float]]:
        """Generate positions in half-metre steps to hit cell edges and distance and height ties."""
        offsets = [[rng.randint(-44, 44) / 2 for _ in "xy"] for _ in range(count)]
        return [
            [east + dx, north + dy, base_z + rng.randrange(8) / 2] for dx, dy in offsets
        ]

    hot_cell = [[round(rng.uniform(30, 31.99), 2) for _ in "xyz"] for _ in range(800)]
    outliers = [[500.0, 500.0, 1.0], [0.125, -0.125, 9000.0], [-300.005, 0.015, -40.0]]
    positions = (
        make_patch(0, 0, 0, 900)
        + make_patch(102_400, 3_072_000, 2500.01, 600)
        + hot_cell
        + outliers
    )
    rows = [make_random_point(xyz) for xyz in positions + INVALID_POSITIONS * 3]
    rows += rng.sample(rows, 60) + [
        make_point(xyz=None, infrared=None, file_name="BLIND.parquet")
    ]
    rng.shuffle(rows)
    return with_sequential_ids(rows, start=-20_000, step=23)


def _generate_text_points(rng: random.Random) -> list[dict]:
    def choose_path() -> str:
        return f"text/{rng.choice(TEXT_FILES[1:])}"

    rows = [
        make_text_point(choose_path(), **{field: raw_value})
        for raw_value in NUMERIC_STRING_CASES
        for field in ("z", "red", "classification", rng.choice(TEXT_FIELDS))
    ]
    rows += [
        make_text_point(),
        make_text_point(),
        make_text_point(choose_path(), **dict.fromkeys(TEXT_FIELDS)),
    ]
    return with_sequential_ids(rows, "row_id")


def _generate_runs(rng: random.Random) -> tuple[list[dict], list[dict]]:
    def make_attempt_log() -> list[str]:
        messages = [
            "Num Executors:"
            + rng.choice(["8", "8", " +8 ", "12", "4", "0", "2147483648", "8.0"]),
            "Num Cores: " + rng.choice(["2", "2", "5", "5", "auto", "-1"]),
            "Executor memory:"
            + rng.choice([" 14g", "", " ", ' "a",\\b ', " 1g\r", " a\r\nb"]),
            "Driver memory"
            + rng.choice([": 4g", " unset", ": a: b", ": x - y", ":null"]),
            "Percentage: "
            + rng.choice(["0.01", "1e-2", "0.025", "0.125", "None", "inf", "0"]),
            " Val Accuracy: " + rng.choice(["0.87", "nan", "1e999"]),
            "Test Accuracy: " + rng.choice(["0.877", ".5", "0.9f"]),
            *(
                f"TIME: {step}: {rng.choice(['1.5', '7', ''])}"
                for step in STEP_LABELS.values()
            ),
            *(
                "TIME: test: 3",
                "TIME: Inference: 4",
                rng.choice(["Concluded!", " Concluded! "]),
            ),
        ]
        lines = [
            logged(message) for message in messages[: rng.choice([3, 9, 99, 99, 99])]
        ]
        trailing_lines = [
            logged("Run stopped", "ERROR"),
            logged("Num Executors: 99", origin="pool:resize:3"),
            logged("Num Cores: 99", origin="__main__:<module>:x"),
            "2024 | ERROR | __main__:<module>:7",
            "",
        ]
        return lines + rng.sample(trailing_lines, 2)

    def make_metrics_csv() -> str:
        header = rng.sample(METRIC_HEADERS, 29) + ["extra", "NUM_TASKS", " numStages"]
        cells = ["1000", "2500", "4001", " +7 "] * 4
        cells += ["0", "-3", "", "None", "1.0", "9" * 19, "\t1"]
        lines = [
            ",".join(rng.choices(cells, k=rng.choice([32, 32, 32, 40, 5])))
            for _ in range(rng.choice([0, 1, 1, 2, 3]))
        ]
        return rng.choice(["\n", "\r\n"]).join(
            ["", ",".join(header), *lines, "", *lines[:1]]
        )

    logs, metrics = [], []
    for run_no in range(90):
        run_path = (
            rng.choice(["", '#a, "b"/', "metrics/s 1/", "metrics/S 1/"])
            + f"run.log-{run_no}"
        )
        lines = (
            [logged("Starting")]
            + make_attempt_log()
            + rng.choice([[], make_attempt_log()])
        )
        logs += make_log_lines(
            run_path + rng.choice([".log"] * 9 + [".LOG", ".log.bak"]), lines
        )
        suffix = rng.choice(["-stagemetrics.csv"] * 9 + [".csv", "-stagemetrics.CSV"])
        metrics.append({"file_path": run_path + suffix, "csv_text": make_metrics_csv()})
    logs += make_log_lines("silent.log", ["Traceback"])
    metrics += [
        {"file_path": "silent-stagemetrics.csv", "csv_text": "elapsedTime\n5"},
        {"file_path": "blank-stagemetrics.csv", "csv_text": ""},
    ]
    rng.shuffle(logs)
    return [line | {"line_no": line["line_no"] * 1000} for line in logs], metrics


def _generate_tasks(rng: random.Random) -> list[dict]:
    def choose_io_metrics() -> dict | None:
        return rng.choice(
            [None, {"record_count": None, "byte_count": 7}, {"record_count": 3}]
        )

    def make_task_attempt(task_id: int) -> dict:
        launched_at = MARCH + timedelta(microseconds=rng.randrange(200_000_000))
        finished_at = launched_at + timedelta(
            microseconds=rng.randrange(-1500, 9_000_000)
        )
        return make_task(
            task_id,
            app_id=rng.choice(["app-1", "app-1", "App-1", ' "odd", app ']),
            stage_no=rng.choice([0, 0, 0, rng.randrange(30)]),
            status=rng.choice(["SUCCESS"] * 5 + ["FAILED", "success"]),
            launched_at=launched_at,
            finished_at=rng.choice([finished_at, finished_at, finished_at, None]),
            run_ms=rng.choice(
                [None, 0, 0, 10, 10, 4096, 90_000, rng.randrange(20_000)]
            ),
            cpu_ms=rng.choice([None, 5]),
            scanned=choose_io_metrics(),
            shuffle_read=choose_io_metrics(),
            shuffle_written=choose_io_metrics(),
        )

    rows = [make_task_attempt(task_id) for task_id in range(300)]
    rows.append(
        make_task(1, app_id="lost", status="LOST", finished_at=None, run_ms=None)
    )
    rows.append(make_task(1, app_id="", finished_at=MARCH - timedelta(microseconds=1)))
    return rows + rng.choices(rows, k=100)
