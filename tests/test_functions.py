"""Unit tests for column expressions. Malformed strings are synthetic."""

from math import inf, nan

from pyspark.sql import functions as F

from echoland.functions import names
from echoland.functions.conditions import null_safe_join_condition
from echoland.functions.grid import centimetres, floor_div
from echoland.functions.numbers import parse_double, parse_integer
from echoland.functions.words import line_count, words
from echoland.literals import literal_table
from tests.support.compare import assert_same_rows


def assert_expression_results(spark, expression, cases: dict, input_type="string"):
    input_df = literal_table(spark, enumerate(cases), f"place int, given {input_type}")
    assert_same_rows(
        input_df.select("place", expression(F.col("given"))), enumerate(cases.values())
    )


def test_parse_double_accepts_only_standard_float_literals(spark):
    valid = {
        "2": 2.0,
        " 2.000 ": 2.0,
        "+2e0": 2.0,
        "-.5": -0.5,
        "nAn": nan,
        "-Infinity": -inf,
    }
    invalid = [
        None,
        "",
        "n/a",
        "12,500",
        "3.1.4",
        "−2",
        "1d",
        "0x10",
        "\t2",
        "2\n",
        "1 2",
        "-",
    ]
    assert_expression_results(
        spark, parse_double, valid | dict.fromkeys([*invalid, "1" * 200_000 + "x"])
    )


def test_parse_integer_rejects_malformed_and_out_of_range_values(spark):
    valid = {" +8 ": 8, "-007": -7, "2147483647": 2**31 - 1}
    invalid = ["2147483648", "8.0", "8.", "1e3", "", "+", "8\r", "1 2", "1,000"]
    assert_expression_results(
        spark, lambda col: parse_integer(col, "int"), valid | dict.fromkeys(invalid)
    )


def test_words_extracts_tokens_of_two_or_more_ascii_letters(spark):
    cases = {
        "The cat-a I saw 2X": ["the", "cat", "saw"],
        "naïve": ["na", "ve"],
        "": [],
        None: None,
    }
    assert_expression_results(spark, words, cases)


def test_trailing_newline_does_not_add_to_line_count(spark):
    assert_expression_results(
        spark, line_count, {"": 0, "a": 1, "a\n": 1, "\n\n": 2, "a\r\nb\rc\nd": 4}
    )


def test_is_train_name_matches_whole_word_only(spark):
    matching = ["TRAIN-1.parquet", "train-2.parquet", "old train.txt"]
    non_matching = ["TRAIN_3.parquet", "TRAINING.parquet", "éTRAIN", "TRAIN1"]
    cases = dict.fromkeys(matching, True) | dict.fromkeys(non_matching, False)
    assert_expression_results(spark, names.is_train_name, cases)


def test_path_and_line_parsing(spark):
    assert_expression_results(
        spark, names.folder_of, {"a/b/c.log": "a/b", "c.log": "", "/c": ""}
    )
    assert_expression_results(
        spark, names.last_token, {"1 2\tA.parquet \r": "A.parquet", " ": "", "A": "A"}
    )
    assert_expression_results(spark, names.decoded_path, {"a%20b+c%C3%A9": "a b+cé"})


def test_centimetres_rounds_half_away_from_zero(spark):
    cases = {0.125: 13, -0.125: -13, 0.124: 12, 1.15: 115, 3_004_568.84: 300_456_884}
    assert_expression_results(spark, lambda _: centimetres("given"), cases, "double")


def test_floor_div_is_exact_beyond_double_precision(spark):
    cases = {-1: -1, -10: -1, -11: -2, 9: 0, 2**62 + 9: (2**62 + 9) // 10}
    assert_expression_results(spark, lambda col: floor_div(col, 10), cases, "bigint")


def test_null_safe_join_handles_hash_collisions(spark):
    """Spark's hash functions skip nulls, so the join keys (null, 5) and (5, null) collide."""
    rows = [("first", None, 5), ("second", 5, None)]
    left = literal_table(spark, rows, "one string, a int, b int")
    right = literal_table(spark, rows, "other string, c int, d int")
    actual = left.join(
        right, null_safe_join_condition([left.a, left.b], [right.c, right.d])
    ).select("one", "other")
    assert_same_rows(actual, [("first", "first"), ("second", "second")])
