import math
import re
from importlib.resources import files

import duckdb
import pyarrow as pa
import pytest

from echoland.llm.contamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from echoland.llm.queries import benchmark_overlap
from tests.llm.corpus import (
    documents,
    replace_random_words,
    get_executed_plan,
    prose,
    table,
)
from tests.support.compare import assert_same_rows, column_types, to_tuples

PASSAGE = prose(30, 0)
BENCHMARK_ITEMS = [
    (1, PASSAGE),
    (1, PASSAGE),
    (10, " ".join(PASSAGE.split()[15:]) + " " + prose(5, 1)),
    (2, "Émile's three"),
    (3, "Lone"),
    (None, prose(12, 2)),
    (4, None),
    (5, " ... "),
    (6, "go " * 12),
    *((100 + item, prose(14, item, 2)) for item in range(5)),
]
DOCUMENTS = [
    (1, f"{prose(20, 3)} {PASSAGE.upper().replace(' ', ', ')}! {prose(20, 4)}"),
    (2, " ".join(PASSAGE.split()[:9])),
    (3, " ".join(PASSAGE.split()[:10])),
    (4, replace_random_words(PASSAGE, 4, 0)),
    (5, "ÉMILE S THREE, but not émile s three"),
    *[(6, "lone")] * 2,
    (6, "alone"),
    (None, prose(12, 2)),
    (7, None),
    (8, ""),
    (9, "go " * 40),
    (10, f"{prose(60_000, 5)} {PASSAGE}"),
    *((100 + document, prose(300, document + 50, 2)) for document in range(5)),
]


def brute_force_contamination(
    text: str | None, config: ContaminationConfig
) -> tuple[int, list[int], list[int]]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(text)) for item_id, text in BENCHMARK_ITEMS
    ):
        window_size = min(len(item_words), config.window_words)
        shingle_size, vocabulary = min(window_size, config.shingle_words), set(
            item_words
        )
        offsets = range(window_size - shingle_size + 1)
        for start in range(len(words) - window_size + 1 if item_words else 0):
            doc_window = words[start : start + window_size]
            if sum(word in vocabulary for word in doc_window) < shingle_size:
                continue
            for item_window in (
                item_words[i : i + window_size]
                for i in range(len(item_words) - window_size + 1)
            ):
                matches = sum(
                    doc_window[i : i + shingle_size]
                    == item_window[i : i + shingle_size]
                    for i in offsets
                )
                if matches >= math.ceil(config.containment * len(offsets)):
                    matched_positions.update(range(start, start + window_size))
                    matched_item_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_item_ids - {None})


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return table(spark, rows, "item_id bigint, text string")


@pytest.mark.parametrize(
    "matching",
    [
        ContaminationConfig(),
        ContaminationConfig(block_bytes=10_000),
        ContaminationConfig(8, 2, 0.7),
    ],
    ids=["exact", "in blocks", "with exchanged words"],
)
def test_find_contamination_matches_brute_force(spark, matching):
    result_df = find_contamination(
        documents(spark, DOCUMENTS), benchmark(spark), matching
    )
    expected = [
        (doc_id, *brute_force_contamination(text, matching))
        for doc_id, text in DOCUMENTS
    ]
    assert sorted(to_tuples(result_df.drop("digest")), key=str) == sorted(
        expected, key=str
    )


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    docs_df = documents(spark, DOCUMENTS[:12])
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns
    expected = [
        row
        for row in DOCUMENTS[:12]
        if not brute_force_contamination(row[1], ContaminationConfig())[1]
    ]
    assert_same_rows(clean_df.select("doc_id", "text"), expected)


def test_empty_tables(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).isEmpty()
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert to_tuples(result_df.drop("digest")) == [(1, 2, [], [])]


def test_benchmark_overlap_matches_reference_sql_without_python_udfs(
    spark, sample_tables
):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_tables}/{name}.parquet").create_view(name)
        reference_sql = (files("echoland.llm") / "benchmark_overlap.sql").read_text()
        expected = pa.table(connection.sql(reference_sql))
    result_df = benchmark_overlap(spark, sample_tables)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(result_df)
    )
    assert column_types(result_df.toArrow()) == column_types(expected)
    assert_same_rows(result_df, expected)
    assert any(expected["contaminated"].to_pylist())
