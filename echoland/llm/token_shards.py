"""Binary shards of token ids, stored in training order.

Documents are concatenated in hash order, and the token stream is split into fixed-length
sequences. A keyed Feistel permutation assigns each sequence a slot, which every task can compute
independently. Each range of slots becomes one file with no header or index, so a trainer reads
sequentially and can resume at any step with one seek.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import asdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoland.functions.grid import floor_div
from echoland.kernels.files import resolve_filesystem
from echoland.llm.kernels.shards import ShardLayout, compress
from echoland.llm.kernels.tokens import Tokenizer
from echoland.llm.kernels.words import iter_text_batches
from echoland.llm.rows import (
    with_node_id,
    integer_range,
    null_to_empty,
    row_key,
    text_digest,
)
from echoland.operators.skew import filter_by_keys, salt_from_hash, with_running_total
from echoland.session import default_settings
from echoland.storage.filesystem import (
    NewTextFile,
    escape_glob,
    glob,
    join_path,
    qualify_path,
)
from echoland.storage.scratch import materialize

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# A Python worker retains several times the memory of its largest batch, long after the task ends.
_BYTES_PER_BATCH = 4 << 20
_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_BYTES_PER_BATCH * 3 // 4)
}

_LAYOUT_FILE = "layout.json"
_CHUNK_BYTES = 1 << 20
_NUM_SKEW_BUCKETS = 1024
_COPIES_PER_BATCH = 1024
_FRAGMENT_SCHEMA = (
    "slot bigint, sequence bigint, place bigint, doc_ids array<bigint>, tokens binary"
)
_INDEX_SCHEMA = (
    "slot bigint, sequence bigint, file_name string, byte_offset bigint, n_tokens bigint, "
    "doc_ids array<bigint>, sha256 string"
)


def write_token_shards(
    documents: DataFrame,
    output: str,
    vocabulary_path: str | None = None,
    key: str = "epoch 0",
    sequence_tokens: int = 4096,
    shard_sequences: int = 1024,
) -> DataFrame:
    """Write ``documents`` (doc_id, text) as token shards to a new or empty folder.

    ``vocabulary_path`` is a tiktoken rank file, by default one under TOKENIZER_DIR. The result,
    also stored in ``output/index``, has one row per sequence: slot, sequence (its position in the
    stream), file_name, byte_offset, n_tokens (without padding), doc_ids and sha256 (of its bytes).

    Each document ends with the end-of-text token, which also pads the last sequence of the stream.
    Null or empty text encodes to that token alone, and long texts span multiple sequences.
    Duplicate rows and null ids are preserved. An empty table produces no shards. The files depend
    on the rows and the key, not on input order or partitioning.
    """
    spark = documents.sparkSession
    folder = qualify_path(spark, output)
    if glob(spark, join_path(escape_glob(folder), "*")):
        raise FileExistsError(f"{output} is not empty")
    rank_file = Path(
        vocabulary_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    tokenizer = Tokenizer(rank_file.read_bytes())
    token_format = tokenizer.dtype, tokenizer.end_of_text
    layout = ShardLayout(sequence_tokens, shard_sequences, *token_format, key)

    index_df = (
        _token_stream(documents, tokenizer.rank_file)
        .mapInArrow(lambda batches: layout.cut(batches), _FRAGMENT_SCHEMA)
        .withColumn("shard", floor_div(F.col("slot"), shard_sequences).cast("int"))
        .repartitionById(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard")
        .groupBy("shard")
        .applyInArrow(lambda fragments: layout.write(fragments, folder), _INDEX_SCHEMA)
    )
    index_path = join_path(folder, "index")
    with default_settings(spark, _ARROW_BATCH_CONF):
        index_df.write.parquet(index_path)
    sequences = spark.read.schema(_INDEX_SCHEMA).parquet(escape_glob(index_path))
    # Write the layout file last, so that readers never load incomplete output.
    with NewTextFile(spark, join_path(folder, _LAYOUT_FILE)) as layout_file:
        layout_file.write_line(
            json.dumps({**asdict(layout), "sequences": sequences.count()})
        )
    return sequences


def read_sequences(folder: str, start: int = 0) -> Iterator[np.ndarray]:
    """Yield the shards' sequences in training order, from slot ``start``. Does not require Spark."""
    filesystem, path = resolve_filesystem(str(folder))
    with filesystem.open_input_stream(f"{path}/{_LAYOUT_FILE}") as layout_file:
        metadata = json.loads(layout_file.read())
    num_sequences = metadata.pop("sequences")
    layout = ShardLayout(**metadata)
    while start < num_sequences:
        shard, row = divmod(start, layout.shard_sequences)
        end = min((shard + 1) * layout.shard_sequences, num_sequences)
        with filesystem.open_input_file(f"{path}/{layout.file_name(shard)}") as stream:
            stream.seek(row * layout.stride)
            for _ in range(start, end):
                content = stream.read(layout.stride)
                yield np.frombuffer(content, layout.dtype, layout.sequence_tokens)
        start = end


def _token_stream(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """Return each document's doc_id, tokens and end offset in the stream, plus the stream length."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(rank_file)
        for batch in batches:
            for texts in iter_text_batches(batch["text"], _BYTES_PER_BATCH):
                tokens = tokenizer.encode(texts)
                yield (
                    batch[: len(texts)]
                    .drop_columns("text")
                    .append_column("n_tokens", pa.array(map(len, tokens), pa.int64()))
                    .append_column("tokens", compress(tokens))
                )
                batch = batch[len(texts) :]

    def sum_chunk_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks, chunk_indices = np.unique(
                batch["chunk"].to_numpy(), return_inverse=True
            )
            token_counts = np.bincount(
                chunk_indices, batch["n_tokens"].to_numpy()
            ).astype(np.int64)
            yield pa.record_batch({"chunk": chunks, "n_tokens": token_counts})

    sort_key = F.xxhash64("doc_id", null_to_empty("text")).alias("order")
    hashed = documents.select(F.col("doc_id").cast("bigint"), sort_key, "text")
    bucket_bytes = dict(
        hashed.groupBy(salt_from_hash("order", _NUM_SKEW_BUCKETS))
        .agg(_text_bytes())
        .collect()
    )
    # A chunk is a hash range. The chunk count depends on corpus size, not cluster size.
    chunk = F.shiftright(
        "order", 63 - (sum(bucket_bytes.values()) // _CHUNK_BYTES).bit_length()
    )
    encoded = (
        _salt_skewed_rows(hashed, bucket_bytes)
        .mapInArrow(
            encode,
            "doc_id bigint, order bigint not null, n_tokens bigint, tokens binary",
        )
        .withColumn("chunk", chunk)
        .repartition("chunk")
    )
    # Summing in mapInArrow consumes whole rows, which lets Spark reuse this shuffle. A plain
    # aggregate would get its own column-pruned shuffle, and the corpus would be encoded again.
    chunk_sizes = (
        encoded.mapInArrow(sum_chunk_tokens, "chunk bigint, n_tokens bigint")
        .groupBy("chunk")
        .agg(F.sum("n_tokens").alias("size"))
    )
    offsets = with_running_total(chunk_sizes, [], ["chunk"], F.col("size"))
    # Spread duplicate rows apart, so that they rarely share a sequence.
    hash_window = Window.partitionBy("chunk").orderBy("order", "doc_id")
    stream_window = Window.partitionBy("chunk").orderBy("copy", "order", "doc_id")
    cumulative_tokens = F.sum("n_tokens").over(
        stream_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = encoded.join(offsets, "chunk", "left")
    return with_offsets.withColumn(
        "copy", F.row_number().over(hash_window) - F.rank().over(hash_window)
    ).select(
        "doc_id",
        "tokens",
        (F.col("running_total") - F.col("size") + cumulative_tokens).alias("end"),
        F.col("group_total").alias("stream_tokens"),
    )


def _text_bytes() -> Column:
    return F.sum(F.octet_length(null_to_empty("text")) + 1).alias("bytes")


def _salt_skewed_rows(df: DataFrame, bucket_bytes: dict[int, int]) -> DataFrame:
    """Salt ``order`` for each copy of a heavily duplicated row, to spread the copies across chunks.

    ``bucket_bytes`` holds the size of each of a fixed number of hash buckets. Duplicates are
    counted only in skewed buckets. A set of duplicates that skews no bucket is at most about a
    thousandth of the corpus, and is left unsalted.
    """
    skew_threshold = 2 * sum(bucket_bytes.values()) / _NUM_SKEW_BUCKETS + _CHUNK_BYTES
    skewed_buckets = [
        bucket for bucket, size in bucket_bytes.items() if size > skew_threshold
    ]
    if not skewed_buckets:
        return df
    in_skewed_bucket = salt_from_hash("order", _NUM_SKEW_BUCKETS).isin(skewed_buckets)
    candidates = df.filter(in_skewed_bucket).withColumn(
        "key", row_key("doc_id", "order", text_digest())
    )
    candidates = materialize(with_node_id(candidates), "suspects")
    key_sizes = candidates.groupBy("key").agg(
        F.count("*").alias("copies"), _text_bytes()
    )
    copies = F.col("copies")
    batch_start = F.col("first")
    hot_keys = materialize(
        key_sizes.filter((copies > 1) & (F.col("bytes") > _CHUNK_BYTES)), "crowds"
    )
    salted = (
        candidates.dropDuplicates(["key"])
        .join(hot_keys, "key")
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), copies - 1, F.lit(_COPIES_PER_BATCH))),
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "key", "first")
        .withColumn("last", F.least(batch_start + _COPIES_PER_BATCH, copies))
        .withColumn("copy", F.explode(integer_range("last", batch_start)))
        .withColumn("order", F.xxhash64("order", "copy"))
    )
    unsalted = filter_by_keys(candidates, hot_keys.select("key"), "node", "anti")
    return (
        df.filter(~in_skewed_bucket)
        .unionByName(unsalted.select(df.columns))
        .unionByName(salted.select(df.columns))
    )
