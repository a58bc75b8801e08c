"""Pack tokens into fixed-length sequences and write them to shard files in training order."""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from echoland.kernels.files import resolve_filesystem
from echoland.llm.kernels.feistel import permute

_DOCUMENTS_PER_BATCH = 1024


def compress(tokens: Iterable[np.ndarray]) -> pa.Array:
    """Compress token IDs with zstd for the shuffle. Spark's own codec compresses them poorly."""
    compressor = zstandard.ZstdCompressor(level=5)
    return pa.array([compressor.compress(ids) for ids in tokens], pa.binary())


@dataclass(frozen=True)
class ShardLayout:
    """Fixed-stride layout: slot s is row ``s % shard_sequences`` of shard ``s // shard_sequences``."""

    sequence_tokens: int
    shard_sequences: int
    dtype: str
    end_of_text: int
    key: str

    @property
    def stride(self) -> int:
        return self.sequence_tokens * np.dtype(self.dtype).itemsize

    @staticmethod
    def file_name(shard_id: int) -> str:
        return f"shard-{shard_id:08d}.bin"

    def cut(self, documents: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split documents into sequence fragments using their end offsets in the token stream.

        Adjacent documents are merged into one fragment, so most fragments are full sequences.
        """
        for batch in documents:
            num_sequences = -(
                -batch["stream_tokens"][0].as_py() // self.sequence_tokens
            )
            for offset in range(0, len(batch), _DOCUMENTS_PER_BATCH):
                starts, doc_ids, chunks = zip(
                    *self._pieces(batch.slice(offset, _DOCUMENTS_PER_BATCH))
                )
                sequence_ids, positions = np.divmod(starts, self.sequence_tokens)
                yield pa.record_batch(
                    {
                        "slot": permute(sequence_ids, num_sequences, self.key),
                        "sequence": sequence_ids,
                        "place": positions,
                        "doc_ids": pa.array(doc_ids, pa.list_(pa.int64())),
                        "tokens": compress(map(np.concatenate, chunks)),
                    }
                )

    def write(self, fragments: pa.Table, output_dir: str) -> pa.Table:
        """Write one shard from its fragments and return a metadata row for each sequence.

        The write is idempotent, and the file is renamed to its final path only once complete.
        """
        fragments = fragments.sort_by([("slot", "ascending"), ("place", "ascending")])
        shard_ids, rows = np.divmod(fragments["slot"].to_numpy(), self.shard_sequences)
        sequences = np.full(
            (rows[-1] + 1, self.sequence_tokens), self.end_of_text, self.dtype
        )
        lengths = np.zeros(len(sequences), np.int64)
        doc_ids = [[] for _ in sequences]
        for row, ids, fragment_doc_ids in zip(
            rows, self._expand(fragments), fragments["doc_ids"].to_pylist()
        ):
            sequences[row, lengths[row] : lengths[row] + len(ids)] = ids
            lengths[row] += len(ids)
            doc_ids[row] += fragment_doc_ids

        (fs, path), name = resolve_filesystem(output_dir), self.file_name(shard_ids[0])
        fs.create_dir(path)
        with fs.open_output_stream(
            temp_path := f"{path}/_{name}.{uuid.uuid4().hex}"
        ) as stream:
            stream.write(sequences.tobytes())
        fs.move(temp_path, f"{path}/{name}")

        first_indices = np.unique(rows, return_index=True)[1]
        return pa.table(
            {
                "slot": fragments["slot"].take(first_indices),
                "sequence": fragments["sequence"].take(first_indices),
                "file_name": [name] * len(sequences),
                "byte_offset": np.arange(len(sequences)) * self.stride,
                "n_tokens": lengths,
                "doc_ids": pa.array(doc_ids, pa.list_(pa.int64())),
                "sha256": [
                    hashlib.sha256(sequence).hexdigest() for sequence in sequences
                ],
            }
        )

    def _expand(self, rows: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
        decompress = zstandard.ZstdDecompressor().decompress
        return (
            np.frombuffer(decompress(blob), self.dtype)
            for blob in rows["tokens"].to_pylist()
        )

    def _pieces(
        self, documents: pa.RecordBatch
    ) -> list[tuple[int, list, list[np.ndarray]]]:
        """Return the stream offset, document IDs and token chunks of each fragment."""
        fragments, prev_end = [], None
        doc_ids = documents["doc_id"].to_pylist()
        ends = documents["end"].to_pylist()
        for doc_id, end, ids in zip(doc_ids, ends, self._expand(documents)):
            while len(ids):
                start = end - len(ids)
                capacity = self.sequence_tokens - start % self.sequence_tokens
                if start != prev_end or capacity == self.sequence_tokens:
                    fragments.append((start, [], []))
                fragments[-1][1].append(doc_id)
                fragments[-1][2].append(ids[:capacity])
                ids = ids[capacity:]
                prev_end = end - len(ids)
        return fragments
