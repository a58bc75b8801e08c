"""Extract the main text of web pages, using per-host suffix arrays to detect boilerplate.

The tags and words of a host's pages form one token stream. Its suffix array finds long substrings
shared by many distinct pages. Blocks covered by those are boilerplate, and unique runs of blocks
are the main text. Markup handles the cases repetition cannot: a marked advert or comment is dropped
even if unique, and a passage in a marked article is kept unless it appears on nearly all pages.

Large hosts are partitioned, but their counts stay exact. A substring on 10% of a host's pages must
be on 10% of the pages in some partition (Savasere, Omiecinski and Navathe, 1995). Each partition
generates candidates, which are then counted in all partitions. Pages are parsed and shuffled once.

A section-specific notice can appear on thousands of pages yet cover under 10% of a large host.
Partitions therefore also count block fingerprints, and a block is considered repeated once it
reaches a fixed page count, regardless of host size.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoland.llm.kernels.boilerplate import PageCounts, HostTokenStream, pack_pages
from echoland.llm.rows import integer_range, null_to_empty
from echoland.llm.strings import extract_host
from echoland.operators.skew import broadcast_or_salted_join

_HOST_SCHEMA = "host string, parts bigint, host_pages bigint"


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for boilerplate detection and host partitioning.

    A substring of ``tokens`` tokens is repeated if it appears on at least ``share`` of a host's
    pages, with a minimum of two. A whole block is also repeated if it appears on ``block_pages``
    distinct pages of the host; blocks under ``tokens`` words also need the same surrounding tokens.

    Each host partition holds about ``part_bytes`` of HTML or ``part_pages`` pages, whichever is
    larger. Both settings bound memory use and do not affect the result.
    """

    tokens: int = 8
    share: float = 0.1
    part_bytes: int = 512 << 10
    part_pages: int = 50
    block_pages: int = 20


def extract_main_text(
    pages_df: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return page_id, url, text and repeated_blocks for each input row (page_id, url, html).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order with a blank line. Null, empty or boilerplate-only HTML yields empty text. Pages
    are never truncated. Pages without a host are grouped as one host. Duplicate rows count as
    copies of the same page, and each keeps its text. Other columns are ignored.
    """
    substring_length = config.tokens
    min_support = config.share

    def with_host_columns(partition: pa.Table, **columns) -> pa.Table:
        metadata = {
            name: partition[name][0].as_py() for name in ("host", "parts", "host_pages")
        }
        metadata["host_pages"] = metadata["host_pages"] or len(partition)
        num_rows = len(columns["substring"])
        return pa.table(
            {name: pa.repeat(value, num_rows) for name, value in metadata.items()}
            | columns
        )

    def generate_candidates(partition: pa.Table) -> pa.Table:
        min_pages = max(
            math.ceil(min_support * len(partition) - 1e-9),
            1 if partition["parts"][0].as_py() > 1 else 2,
        )
        return with_host_columns(
            partition,
            substring=HostTokenStream(partition["packed"], substring_length).repeats(
                min_pages
            ),
        )

    def count_candidates(partition: pa.Table, candidates: pa.Table) -> pa.Table:
        if not (len(partition) and len(candidates)):
            return pa.table({})
        stream = HostTokenStream(partition["packed"], substring_length)
        substrings, counts = stream.count(candidates["substring"].to_numpy())
        return with_host_columns(partition, substring=substrings, pages=counts)

    def count_passages(partition: pa.Table) -> pa.Table:
        # Skip small hosts: anything on block_pages pages already meets the share threshold.
        if (
            min_support * (partition["host_pages"][0].as_py() or len(partition))
            <= config.block_pages
        ):
            return pa.table({})
        stream = HostTokenStream(partition["packed"], substring_length)
        passages, counts = stream.count_passages(partition["identity"].to_numpy())
        key_columns = {
            name: pa.repeat(partition[name][0], len(passages))
            for name in ("host", "part")
        }
        return pa.table(key_columns | {"passage": passages, "pages": counts})

    def extract_texts(partition: pa.Table, repeats: pa.Table) -> pa.Table:
        if not len(partition):
            return pa.table({})
        page_counts = _to_page_counts(repeats, "substring"), _to_page_counts(
            repeats, "passage"
        )
        host_pages = partition["host_pages"][0].as_py() or len(partition)
        texts, repeated_blocks = HostTokenStream(
            partition["packed"], substring_length
        ).main_texts(*page_counts, host_pages)
        return pa.table(
            {
                "page": partition["page"],
                "text": texts,
                "repeated_blocks": repeated_blocks,
            }
        )

    parsed_df = _parse_and_partition_pages(pages_df, config)
    partitions = parsed_df.groupBy("host", "part")
    page_type = dict(parsed_df.dtypes)["page"]
    candidates_df = partitions.applyInArrow(
        generate_candidates, f"{_HOST_SCHEMA}, substring bigint"
    ).distinct()
    repeated_substrings_df = (
        partitions.cogroup(
            _replicate_across_partitions(candidates_df).groupBy("host", "part")
        )
        .applyInArrow(
            count_candidates, f"{_HOST_SCHEMA}, substring bigint, pages bigint"
        )
        .groupBy("host", "parts", "host_pages", "substring")
        .agg(F.sum("pages").alias("pages"))
        .filter(
            F.col("pages")
            >= F.greatest(min_support * F.col("host_pages") - 1e-9, F.lit(2))
        )
    )
    repeated_passages_df = (
        partitions.applyInArrow(
            count_passages, "host string, part bigint, passage bigint, pages bigint"
        )
        .groupBy("host", "passage")
        .agg(F.sum("pages").alias("pages"), F.collect_list("part").alias("found_in"))
        .filter(F.col("pages") >= config.block_pages)
        .select("host", F.explode("found_in").alias("part"), "passage", "pages")
    )
    repeats_df = _replicate_across_partitions(repeated_substrings_df).unionByName(
        repeated_passages_df, allowMissingColumns=True
    )
    return (
        partitions.cogroup(repeats_df.groupBy("host", "part"))
        .applyInArrow(
            extract_texts, f"page {page_type}, text string, repeated_blocks bigint"
        )
        .select("page.*", "text", "repeated_blocks")
    )


def _parse_and_partition_pages(
    pages_df: DataFrame, config: BoilerplateConfig
) -> DataFrame:
    """Parse pages and repartition by (host, part). host_pages is null for single-partition hosts."""

    @F.arrow_udf("binary")
    def parse_html(html: pa.Array) -> pa.Array:
        return pack_pages(html)

    with_host_df = pages_df.select(
        F.struct("page_id", "url").alias("page"),
        extract_host("url").alias("host"),
        null_to_empty("html").alias("html"),
    )
    partitions_by_size = F.ceil(F.sum(F.octet_length("html") + 1) / config.part_bytes)
    partitions_by_count = F.floor(F.count("*") / config.part_pages)
    large_hosts_df = (
        with_host_df.groupBy("host")
        .agg(
            F.least(partitions_by_size, partitions_by_count).alias("parts"),
            F.count("*").alias("host_pages"),
        )
        .filter(F.col("parts") > 1)
    )
    joined_df = broadcast_or_salted_join(with_host_df, large_hosts_df, "host", "page")
    num_partitions = F.coalesce("parts", F.lit(1))
    page_hash = F.xxhash64("page", "html")
    return joined_df.select(
        "host",
        F.pmod(page_hash, num_partitions).alias("part"),
        num_partitions.alias("parts"),
        "host_pages",
        "page",
        page_hash.alias("identity"),
        parse_html("html").alias("packed"),
    ).repartition("host", "part")


def _replicate_across_partitions(df: DataFrame) -> DataFrame:
    return df.withColumn("part", F.explode(integer_range("parts")))


def _to_page_counts(repeats: pa.Table, key_column: str) -> PageCounts:
    non_null_rows = repeats.filter(pc.is_valid(repeats[key_column]))
    return non_null_rows[key_column].to_numpy(), non_null_rows["pages"].to_numpy()
