import hashlib
import re

from pyspark.sql import functions as F

from echoland.llm.queries import secret_spans
from echoland.llm.secret_scan import BASE_RULES, Rule, SecretLedger
from echoland.sources.tables import read_table
from tests.llm.corpus import documents, prose, table
from tests.support.compare import assert_same_rows, to_tuples

# All credentials here are made up for the tests.
HEX = "0123456789abcdef01"
ACCESS = "AKIA" + "MADEUP0" * 2
ROWS = [
    (1, f'🙂 é Token = "{HEX}" and {ACCESS}, {ACCESS[:-1]}.'),
    (2, "token=secret: long_enough_value"),
    (3, "API_KEY':'made/up+value==' passwd:short apikey=0123456789ab"),
    (4, HEX[:15]),
    *[(5, HEX)] * 2,
    (5, "another text of the same id"),
    (None, f"{ACCESS}{ACCESS}"),
    (6, None),
    (7, ""),
    (8, f"{prose(100_000, 0)} {f'{HEX} ' * 20_000}"),
]


def brute_force_secret_scan(text: str | None) -> tuple:
    key_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = {
        "assign": (key_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized = ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )
    counts = (sum(span[0] == kind for span in spans) for kind in rules)
    return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized


def test_spans_match_brute_force(spark, sample_tables, tmp_path):
    rows = ROWS + to_tuples(
        read_table(spark, sample_tables, "documents").select("doc_id", "text")
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [(doc_id, *brute_force_secret_scan(text)) for doc_id, text in rows]
    assert_same_rows(secret_spans(spark, str(tmp_path)), expected)


def test_detects_well_known_secret_formats(spark, tmp_path):
    secrets = {
        "private_key": "-----BEGIN MADE UP PRIVATE KEY-----\nbWFkZSB1cA==",
        "github": "ghp_" + "MadeUp" * 6,
        "jwt": "eyJmadeupxx.eyJmadeupxx.madeupxx",
        "url_password": "://nobody:madeup@",
    }
    text = " ".join(secrets.values())
    spans = (
        SecretLedger(spark, str(tmp_path))
        .scan(documents(spark, [(1, text)]))
        .first()
        .spans
    )
    assert {kind: text[start:end] for kind, start, end in spans} == secrets


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    def scan(rows, rules) -> tuple[dict, int]:
        ledger = SecretLedger(spark, str(tmp_path), rules)
        versions_df = table(spark, rows, "path string, revision int, text string")
        results = ledger.scan(versions_df, ["path", "revision"]).collect()
        kinds = {
            (row.path, row.revision): [span.kind for span in row.spans]
            for row in results
        }
        return kinds, ledger.entries().agg(F.sum(F.size("rules"))).first()[0]

    history = [("a", 1, HEX), ("a", 2, "removed"), ("b", 1, HEX)]
    expected = {("a", 1): ["hex"], ("a", 2): [], ("b", 1): ["hex"]}
    assert scan(history, BASE_RULES) == scan(history, BASE_RULES) == (expected, 2 * 3)

    history += [("c", 1, HEX), ("c", 2, ACCESS)]
    expected |= {("c", 1): ["hex"], ("c", 2): ["access"]}
    assert scan(history, BASE_RULES) == (expected, 3 * 3)

    stricter_rules = (*BASE_RULES[:2], Rule("hex", "[0-9a-f]{32,}"))
    assert scan(history, stricter_rules) == (
        dict.fromkeys(expected, []) | {("c", 2): ["access"]},
        3 * 4,
    )


def test_empty_input_leaves_ledger_empty(spark, tmp_path):
    ledger = SecretLedger(spark, str(tmp_path))
    assert ledger.scan(documents(spark, [])).isEmpty() and ledger.entries().isEmpty()
