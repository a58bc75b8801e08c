"""Executor-side folder listing and tile file reading, with paths supplied as input rows."""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem

_MAX_BUFFER_BYTES = 128 << 20


def resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and the path within it."""
    if folder.startswith("file:") or "://" not in folder:
        return LocalFileSystem(), folder.removeprefix("file:").removeprefix(
            "//"
        ).rstrip("/")
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1).rstrip("/"))


def expand_folders(
    entries: Iterator[pa.RecordBatch], root: str, to_any_depth: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry (a row with null size_bytes) with the folder's contents."""
    fs, base = resolve_filesystem(root)
    for batch in entries:
        yield batch.filter(batch["size_bytes"].is_valid())
        for folder in (
            batch["file_path"].filter(batch["size_bytes"].is_null()).to_pylist()
        ):
            selector = FileSelector(
                f"{base}/{folder}".rstrip("/"), recursive=to_any_depth
            )
            listing = [
                (entry.path[len(base) + 1 :], entry.size, entry.mtime)
                for entry in fs.get_file_info(selector)
                if entry.is_file
                or entry.type == FileType.Directory
                and not to_any_depth
            ]
            if listing:
                yield pa.record_batch(list(zip(*listing)), batch.schema)


def list_row_groups(
    paths: Iterator[pa.RecordBatch], root: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield one row per row group of each file, or one error row if its footer is unreadable.

    ``schema`` has file_path, row_group, first_row, is_whole_file and error. Missing files are
    skipped.
    """
    fs, base = resolve_filesystem(root)
    for path in (path for batch in paths for path in batch["file_path"].to_pylist()):
        try:
            footer = pq.read_metadata(f"{base}/{path}", filesystem=fs)
        except FileNotFoundError:
            continue
        except (OSError, pa.ArrowException) as error:
            groups = [(path, 0, 0, True, str(error))]
        else:
            sizes = [
                footer.row_group(group).num_rows
                for group in range(footer.num_row_groups)
            ]
            offsets = enumerate(np.cumsum([0, *sizes])[:-1].tolist())
            groups = [
                (path, group, offset, len(sizes) == 1, None)
                for group, offset in offsets
            ]
        if groups:
            yield pa.record_batch(list(zip(*groups)), schema)


def check_row_groups(
    groups: Iterator[pa.RecordBatch], root: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the input row groups, setting error on those that cannot be read as ``schema``.

    Validation of single-group files is deferred to read time, as a failure affects no other group.
    """
    read_group = _make_row_group_reader(root, schema)

    def validate(group: dict) -> dict:
        try:
            for _ in () if group["is_whole_file"] else read_group(group):
                pass
        except (OSError, pa.ArrowException) as error:
            return group | {"error": str(error)}
        return group

    for batch in groups:
        yield pa.RecordBatch.from_pylist(
            list(map(validate, batch.to_pylist())), batch.schema
        )


def read_row_groups(
    groups: Iterator[pa.RecordBatch], root: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of each validated row group, or one error row if it is unreadable.

    ``schema`` has file_path, row_index, error and the fields to read.
    """
    read_group = _make_row_group_reader(root, schema)

    def make_error_batch(group: dict, error: str) -> pa.RecordBatch:
        columns = {
            "file_path": pa.array([group["file_path"]]),
            "error": pa.array([error]),
        }
        return _conform_to_schema(columns, schema)

    def read_atomically(group: dict) -> Iterable[pa.RecordBatch]:
        buffer, total_bytes = [], 0
        try:
            for batch in read_group(group):
                if (total_bytes := total_bytes + batch.nbytes) <= _MAX_BUFFER_BYTES:
                    buffer.append(batch)
        except (OSError, pa.ArrowException) as error:
            return [make_error_batch(group, str(error))]
        # A group too large to buffer has now been validated, so stream it in a second pass.
        return buffer if total_bytes <= _MAX_BUFFER_BYTES else read_group(group)

    for group in (group for batch in groups for group in batch.to_pylist()):
        if group["error"] is not None:
            yield make_error_batch(group, group["error"])
        else:
            yield from (
                read_atomically(group) if group["is_whole_file"] else read_group(group)
            )


def read_schemas(
    paths: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct file schemas with lowercased field names, skipping unreadable footers."""
    (fs, base), schemas = resolve_filesystem(root), set()
    for path in (path for batch in paths for path in batch["file_path"].to_pylist()):
        try:
            file_schema = pq.read_schema(f"{base}/{path}", filesystem=fs)
        except (OSError, pa.ArrowException):
            continue
        normalised_schema = pa.schema(
            (field.name.lower(), field.type) for field in file_schema
        )
        schemas.add(normalised_schema.serialize().to_pybytes())
    yield pa.record_batch({"schema": pa.array(schemas, pa.binary())})


def _make_row_group_reader(
    root: str, schema: pa.Schema
) -> Callable[[dict], Iterator[pa.RecordBatch]]:
    """Return a row group reader that reuses the open file for consecutive groups of one file."""
    fs, base = resolve_filesystem(root)

    @lru_cache(maxsize=1)
    def open_file(path: str) -> pq.ParquetFile:
        return pq.ParquetFile(f"{base}/{path}", filesystem=fs)

    def read_group(group: dict) -> Iterator[pa.RecordBatch]:
        tile = open_file(group["file_path"])
        start = group["first_row"]
        group_ids = [group["row_group"]]
        projection = [
            name for name in tile.schema_arrow.names if name.lower() in schema.names
        ]
        for batch in tile.iter_batches(
            row_groups=group_ids, columns=projection, use_threads=False
        ):
            columns = {name.lower(): batch[name] for name in projection}
            columns["file_path"] = pa.repeat(group["file_path"], len(batch))
            columns["row_index"] = pa.array(
                np.arange(start, start := start + len(batch))
            )
            yield _conform_to_schema(columns, schema)

    return read_group


def _conform_to_schema(
    columns: dict[str, pa.Array], schema: pa.Schema
) -> pa.RecordBatch:
    nulls = pa.nulls(len(columns["file_path"]))
    return pa.record_batch(
        [columns.get(f.name, nulls).cast(f.type) for f in schema], schema
    )
