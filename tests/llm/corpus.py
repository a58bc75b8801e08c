"""Helpers for building small test DataFrames. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoland.literals import literal_table

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMN_NAMES = "key row node digest words size score label host blob copies order rate _lane".split()


def prose(num_words: int, seed: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(_word(rng.randrange(vocab_size)) for _ in range(num_words))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = _word(rng.randrange(10**8, 10**9))
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' internal ones."""
    return literal_table(spark, rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _word(word_id: int) -> str:
    syllables = "ba de fi go hu ka le mi no pu".split()
    return "".join(syllables[int(digit)] for digit in str(word_id))
