import random
from collections import Counter

import numpy as np
import pytest

from echoland.literals import literal_table
from echoland.llm.mixing import MixConfig, cyclic_weights, mix_documents, plan_mix
from echoland.llm.queries import source_mix
from tests.llm.corpus import table
from tests.support.compare import assert_same_rows, to_tuples

SOURCES = {"B": 600, "a": 40, "b": 5, "é": 60, "": 80, None: 70}
ROWS = [
    (
        doc_id,
        source,
        "word\u00a0joined \t" * int(random.Random(doc_id).lognormvariate(3, 1)),
    )
    for doc_id, source in enumerate(Counter(SOURCES).elements())
]


def documents(spark, rows):
    return table(spark, rows, "doc_id bigint, source string, text string")


@pytest.fixture(scope="module")
def plan(spark):
    docs_df = documents(spark, ROWS)
    return plan_mix(docs_df, cyclic_weights(docs_df)).orderBy("doc_id").toPandas()


def filter_by_source(plan, source):
    return plan[[row[1] == source for row in ROWS]]


def test_targets_follow_weights_up_to_per_source_cap(plan):
    assert plan["size"].tolist() == [text.count("word") for _, _, text in ROWS]
    weights = {"": 1, "B": 2, "a": 3, "b": 1, "é": 2, None: 3}
    sizes = {source: filter_by_source(plan, source)["size"].sum() for source in weights}
    targets = {}
    remaining_budget = sum(sizes.values())
    for source in sorted(weights, key=lambda source: sizes[source] / weights[source]):
        share = weights[source] / sum(
            weights[other] for other in weights if other not in targets
        )
        targets[source] = min(remaining_budget * share, 3 * sizes[source])
        remaining_budget -= targets[source]
    assert 1 < sum(targets[source] == 3 * sizes[source] for source in weights) < 5
    for source in weights:
        source_plan = filter_by_source(plan, source)
        assert set(source_plan["source_size"]) == {sizes[source]}
        assert source_plan["target"].to_numpy() == pytest.approx(targets[source])


@pytest.mark.parametrize("source", SOURCES)
def test_rates_are_exponentially_tilted_and_copies_meet_target(plan, source):
    source_plan = filter_by_source(plan, source).query("size > 0")
    target = source_plan["target"].iloc[0]
    unclipped = source_plan.query("rate < 3 and rate > 1e-4")
    assert source_plan["size"] @ source_plan["rate"] == pytest.approx(target, rel=1e-4)
    tilts = np.log(unclipped["rate"]) / unclipped["size"]
    assert unclipped.empty or np.ptp(tilts) < 1e-6
    assert (
        (source_plan["copies"] - source_plan["rate"]).abs() < 1
    ).all() and source_plan["copies"].max() <= 3
    assert source_plan["size"] @ source_plan["copies"] == pytest.approx(
        target, rel=0.005
    )


def test_mixed_rows_match_plan_regardless_of_partitioning(spark, plan):
    docs_df = documents(spark, ROWS[::-1]).repartition(7)
    mixed_df = mix_documents(docs_df, cyclic_weights(docs_df))
    assert mixed_df.columns == docs_df.columns
    expected = [row for row, copies in zip(ROWS, plan["copies"]) for _ in range(copies)]
    assert_same_rows(mixed_df.select("doc_id", "source", "text"), expected)


def test_handles_edge_case_rows_with_uniform_rate_per_source(spark):
    rows = [*[(None, "same", "a b")] * 50, (1, "blank", None), (2, "blank", " ")]
    rows += [(3, "unlisted", "a"), (4, "long", "a " * 300_000), (4, "long", "a")]
    weights = [("same", 1.0), ("blank", 1.0), ("long", 4999.0)]
    weights = literal_table(spark, weights, "source string, weight double")
    plan_df = plan_mix(documents(spark, rows), weights, MixConfig(length_power=0))
    copies_df = plan_df.groupBy("doc_id", "size").sum("copies")
    expected = [
        (None, 2, 30),
        (1, 0, 0),
        (2, 0, 0),
        (3, 1, 0),
        (4, 300_000, 1),
        (4, 1, 2),
    ]
    assert_same_rows(copies_df, expected)


def test_sample_source_totals_are_close_to_targets(spark, sample_tables):
    totals_df = (
        source_mix(spark, sample_tables).groupBy("source_size", "target").sum("taken")
    )
    assert (
        max(abs(sampled / target - 1) for _, target, sampled in to_tuples(totals_df))
        < 0.01
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_empty_corpus_produces_empty_mix(spark, rows):
    rows = documents(spark, rows)
    assert mix_documents(rows, cyclic_weights(rows)).isEmpty()
