"""Batch-level row deduplication within a task."""

from collections.abc import Iterator

import pyarrow as pa


def distinct_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows within each batch. Duplicates across batches are not removed."""
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()
