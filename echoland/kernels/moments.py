"""Co-moments of all column pairs of one partition, accumulated batch by batch."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sum_up_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per column pair: the count, both means, and the sums of centred products.

    Values are shifted by the partition's first row, so a constant column has exactly zero
    variance and large coordinates lose no precision.
    """
    count = 0
    origin = None
    mean = 0.0
    comoments = 0.0
    names = None
    for batch in batches:
        if not len(batch):
            continue
        values = np.stack([column.to_numpy() for column in batch.columns])
        if origin is None:
            origin = values[:, 0].copy()
            names = np.array(batch.schema.names)
        values -= origin[:, None]
        batch_mean = values.mean(axis=1)
        values -= batch_mean[:, None]
        delta = batch_mean - mean
        weight = len(batch) / (count + len(batch))
        comoments = (
            comoments + values @ values.T + np.outer(delta, delta) * count * weight
        )
        mean = mean + delta * weight
        count += len(batch)
    if count:
        idx_a, idx_b = np.triu_indices(len(names), k=1)
        yield pa.record_batch(
            {
                "feature_a": names[idx_a],
                "feature_b": names[idx_b],
                "points": np.full(len(idx_a), count),
                "mean_a": (origin + mean)[idx_a],
                "mean_b": (origin + mean)[idx_b],
                "products_aa": comoments[idx_a, idx_a],
                "products_ab": comoments[idx_a, idx_b],
                "products_bb": comoments[idx_b, idx_b],
            }
        )
