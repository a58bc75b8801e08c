import pytest

import corpus_pipeline
from echoland.llm.token_shards import read_sequences
from echoland.sources.tables import read_table
from echoland.storage.scratch import materialize
from tests.llm.corpus import replace_random_words, table
from tests.support.compare import to_tuples

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def clean_texts(spark, sample_tables) -> list[str]:
    docs_df, labels_df = (
        read_table(spark, sample_tables, name) for name in ("documents", "labels")
    )
    clean_df = docs_df.join(labels_df.filter("quality = 1"), "doc_id").filter(
        "n_chars > 2000"
    )
    clean_df = corpus_pipeline.decontaminate(spark, clean_df, sample_tables)
    return [row.text for row in clean_df.orderBy("doc_id").take(6)]


def test_each_stage_removes_only_expected_documents(spark, sample_tables, clean_texts):
    benchmark_text = read_table(spark, sample_tables, "benchmark").first().text
    texts = dict(enumerate(clean_texts[:4])) | {
        10: "### ".join(clean_texts[4].split()),
        11: None,
        20: clean_texts[0],
        21: replace_random_words(clean_texts[1], 2, 0),
        30: f"{clean_texts[5]}\n{benchmark_text}",
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    docs_df = table(spark, rows + rows[:1], SCHEMA)
    *filters, (_, encode) = corpus_pipeline.STAGES
    expected = [
        [0, 0, 1, 2, 3, 20, 21, 30],
        [0, 1, 2, 3, 30],
        [0, 1, 2, 3],
        [0, 1, 2, 3],
    ]
    for (name, stage), doc_ids in zip(filters, expected, strict=True):
        filtered_df = materialize(stage(spark, docs_df, sample_tables), name)
        assert filtered_df.dtypes == docs_df.dtypes
        assert sorted(row.doc_id for row in filtered_df.collect()) == doc_ids
        docs_df = filtered_df
    sequences = encode(spark, docs_df, sample_tables).collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {0, 1, 2, 3}


def test_every_stage_handles_empty_input(spark, sample_tables):
    for _, stage in corpus_pipeline.STAGES:
        assert not to_tuples(stage(spark, table(spark, [], SCHEMA), sample_tables))


def test_run_writes_readable_shards(spark, sample_tables, tmp_path):
    index_df = corpus_pipeline.run(spark, sample_tables, str(tmp_path))
    assert index_df.count() == len(list(read_sequences(tmp_path))) > 100
