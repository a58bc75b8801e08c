"""Incremental secret scanning of every version of every text, using only DataFrame operations.

Texts are treated as content-addressed blobs. A ledger records which rule versions have scanned each
blob, and where they matched. A run scans only the (blob, rule) pairs missing from the ledger, and
joins all findings back to every row that contains the blob. The ledger stores offsets, never the
secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from echoland.literals import literal_table
from echoland.llm.rows import null_to_empty
from echoland.operators.skew import filter_by_keys, salted_join
from echoland.storage.scratch import materialize
from echoland.storage.versions import AppendTable

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_LEDGER_ENTRY_SCHEMA = (
    "blob string, rules array<string>, "
    "findings array<struct<rule: string, start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class Rule:
    """Finds the leftmost non-overlapping, non-empty matches of a Java regex.

    A match is then dropped if its capture ``group`` has fewer than ``shortest`` characters.
    """

    kind: str
    pattern: str
    shortest: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """A fingerprint of the rule, so that editing the rule triggers a full rescan with it."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        shortest=12,
        group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)

# The base rules, plus credentials with well-known formats.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


class SecretLedger:
    """Scan history stored in a folder. An interrupted run leaves the ledger unchanged."""

    def __init__(self, spark: SparkSession, folder: str, rules: Sequence[Rule] = RULES):
        self._table = AppendTable(spark, folder)
        self._rules = {rule.version: rule for rule in rules}

    def entries(self) -> DataFrame:
        """Return one row per blob and run, with the rule versions applied and their findings."""
        if self._table.versions():
            return self._table.read()
        return literal_table(self._table.spark, [], _LEDGER_ENTRY_SCHEMA)

    def scan(
        self, documents: DataFrame, id_columns: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Scan each row's text and return its ``id_columns``, blob hash and detected spans.

        Any columns can serve as the id, such as a path and a revision; ids may be duplicated or
        null. Spans have kind, start and exclusive end, in code points, and are sorted by start and
        then by rule order. Null text is treated as empty and has no spans.
        Texts are never truncated. Other columns are ignored.
        """
        text = null_to_empty("text")
        blobs = documents.select(
            F.struct(*id_columns).alias("path"),
            F.sha2(text, 256).alias("blob"),
            text.alias("text"),
        )
        paths = materialize(blobs.drop("text"), "paths")
        pending = materialize(self._pending(paths), "pending")
        if num_pending := pending.count():
            if 2 * num_pending < paths.count():
                # Most rows contain a known blob, so filter their texts out before the shuffle.
                blobs = filter_by_keys(blobs, pending.select("blob"), "path")
            texts = blobs.drop("path").dropDuplicates(["blob"])
            self._table.append(self._scan(texts.join(pending, "blob")))

        spans = F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)).alias("spans")
        return salted_join(paths, self._spans(), "blob", "path").select(
            "path.*", "blob", spans
        )

    def _pending(self, paths: DataFrame) -> DataFrame:
        """Return the blobs that still need scanning, with the rules pending for each."""
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        current_rules = F.lit(list(self._rules))
        return (
            paths.select("blob")
            .distinct()
            .join(scanned, "blob", "left")
            .select(
                "blob",
                F.coalesce(F.array_except(current_rules, "seen"), current_rules).alias(
                    "rules"
                ),
            )
            .filter(F.size("rules") > 0)
        )

    def _scan(self, texts: DataFrame) -> DataFrame:
        """Build ledger entries from (blob, text, rules). All steps preserve partitioning by blob."""
        matches = F.concat(*map(_matches, self._rules.values()))
        match_window = Window.partitionBy("blob", "rule").orderBy("number")
        end = F.col("end")
        finding = F.struct("rule", (end - F.col("length")).alias("start"), end)
        return (
            texts.select("blob", "rules", F.inline_outer(matches))
            .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(match_window))
            .groupBy("blob", "rules")
            .agg(F.collect_list(F.when(F.col("passes"), finding)).alias("findings"))
        )

    def _spans(self) -> DataFrame:
        """Return the spans found by the current rules, for each blob that has any."""
        kinds = F.lit([rule.kind for rule in self._rules.values()])
        sorted_findings = F.sort_array(F.collect_set(F.struct("start", "rank", "end")))

        def to_span(finding: Column) -> Column:
            return F.struct(
                F.element_at(kinds, finding["rank"]), finding["start"], finding["end"]
            )

        return (
            self.entries()
            .select("blob", F.inline("findings"))
            .withColumn(
                "rank", F.array_position(F.lit(list(self._rules)), F.col("rule"))
            )
            .filter(F.col("rank") > 0)
            .withColumn("rank", F.col("rank").cast("int"))
            .groupBy("blob")
            .agg(
                F.transform(sorted_findings, to_span).cast(_SPANS_SCHEMA).alias("spans")
            )
        )


def _matches(rule: Rule) -> Column:
    """Return a rule's matches if it is pending, each with its length and the preceding gap."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("group"),
        F.split("text", pattern).alias("gap"),
    )

    def to_match_struct(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            index.alias("number"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["match"]).alias("length"),
            (F.length(part["group"]) >= rule.shortest).alias("passes"),
        )

    should_extract = F.array_contains("rules", rule.version) & F.rlike("text", pattern)
    return F.when(should_extract, F.transform(parts, to_match_struct)).otherwise(
        F.array()
    )
