import hashlib
import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from echoland.llm.kernels.tokens import Tokenizer
from echoland.llm.token_shards import (
    DEFAULT_VOCABULARY,
    _token_stream,
    read_sequences,
    write_token_shards,
)
from tests.llm.corpus import documents, get_executed_plan, prose

ROWS = [
    *((n, prose(1 + n, n)) for n in range(60)),
    *[(60, "twice <|endoftext|> über 字 🙂\n\n  ")] * 2,
    (None, "no id"),
    (61, None),
    (62, ""),
    (63, prose(300_000, 0)),
]
SHARD_CONFIG = {"sequence_tokens": 512, "shard_sequences": 100}


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes())


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("token shards")
    index_df = write_token_shards(
        documents(spark, ROWS), str(shard_dir), **SHARD_CONFIG
    )
    return shard_dir, index_df.orderBy("slot").collect()


def read_shard_bytes(shard_dir: Path) -> list[bytes]:
    return [path.read_bytes() for path in sorted(shard_dir.glob("*.bin"))]


def test_round_trip_preserves_every_document(written, tokenizer):
    shard_dir, index = written
    sequences = sorted(
        zip(index, read_sequences(shard_dir), strict=True), key=lambda pair: pair[0][1]
    )
    stream = np.concatenate([ids[: row.n_tokens] for row, ids in sequences])
    doc_tokens = np.split(stream, np.flatnonzero(stream == tokenizer.end_of_text) + 1)[
        :-1
    ]
    expected = [tokenizer.encoding.encode_ordinary(text or "") for _, text in ROWS]
    assert sorted(ids[:-1].tolist() for ids in doc_tokens) == sorted(expected)
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in ROWS
    }


def test_each_slot_is_written_once_at_fixed_stride(written):
    shard_dir, index = written
    assert [row.slot for row in index] == sorted(row.sequence for row in index)
    assert index[-1].slot == len(index) - 1
    assert sum(row.slot == row.sequence for row in index) < 10
    assert sum(row.n_tokens < 512 for row in index) <= 1
    shards = read_shard_bytes(shard_dir)
    assert {len(shard) for shard in shards[:-1]} == {100 * 1024}
    for row in index:
        assert row.byte_offset == row.slot % 100 * 1024
        content = shards[row.slot // 100][row.byte_offset :][:1024]
        assert hashlib.sha256(content).hexdigest() == row.sha256


def test_reading_resumes_at_any_slot(written):
    sequences = list(read_sequences(written[0]))
    for start in (1, 100, 237, len(sequences) - 1):
        assert np.array_equal(
            list(read_sequences(written[0], start)), sequences[start:]
        )
    assert not list(read_sequences(written[0], len(sequences)))


def test_shards_depend_on_shuffle_key_not_partitioning(spark, written, tmp_path):
    docs_df = documents(spark, ROWS[::-1]).repartition(7)
    write_token_shards(docs_df, str(tmp_path / "same"), **SHARD_CONFIG)
    write_token_shards(docs_df, str(tmp_path / "other"), key="epoch 1", **SHARD_CONFIG)
    assert read_shard_bytes(tmp_path / "same") == read_shard_bytes(written[0])
    first, second = (
        list(map(bytes, read_sequences(shard_dir))) for shard_dir in tmp_path.iterdir()
    )
    assert first != second and sorted(first) == sorted(second)


def test_duplicate_documents_are_packed_into_different_sequences(spark, tmp_path):
    docs_df = documents(spark, [(n, prose(30, n)) for n in range(40)] * 3)
    index = write_token_shards(docs_df, str(tmp_path), **SHARD_CONFIG).collect()
    assert all(len(set(row.doc_ids)) == len(row.doc_ids) for row in index)


def test_heavily_duplicated_row_is_spread_evenly_across_stream(spark, tokenizer):
    doc_id = F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id")
    docs_df = spark.range(9000).select(doc_id, F.lit(prose(80, 0)).alias("text"))
    stream = (
        _token_stream(docs_df, tokenizer.rank_file).select("end", "doc_id").collect()
    )
    end_offsets, doc_ids = zip(*sorted(stream, key=lambda row: row.end))
    assert end_offsets == tuple(
        range(end_offsets[0], 9001 * end_offsets[0], end_offsets[0])
    )
    assert sorted(filter(None, doc_ids)) == [n for n in range(9000) if n % 3]
    null_fractions = np.equal(doc_ids, None).reshape(4, -1).mean(axis=1)
    assert null_fractions == pytest.approx(1 / 3, abs=0.05)


def test_corpus_is_encoded_once(spark, tokenizer):
    assert (
        get_executed_plan(
            _token_stream(documents(spark, ROWS), tokenizer.rank_file)
        ).count("encode(")
        == 1
    )


def test_existing_shards_are_not_overwritten(spark, written):
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, ROWS), str(written[0]))


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write_token_shards(documents(spark, []), str(tmp_path)).isEmpty()
    assert not read_shard_bytes(tmp_path) and not list(read_sequences(tmp_path))
