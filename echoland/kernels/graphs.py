"""Connected components of a graph that fits in memory."""

import numpy as np
import pyarrow as pa


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node in its component, given the edges src[i]-dst[i]."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        src, dst = root[src], root[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return root


def find_roots(links: pa.Table) -> pa.Table:
    """Map every node in the (node, other) edge list to the root of its connected component."""
    endpoints = pa.chunked_array(links["node"].chunks + links["other"].chunks)
    encoded = endpoints.combine_chunks().dictionary_encode()
    src, dst = np.split(encoded.indices.to_numpy(), 2)
    root = label_connected_components(len(encoded.dictionary), src, dst)
    return pa.table({"node": encoded.dictionary, "root": encoded.dictionary.take(root)})
