"""Executor-side file operations that Spark's data sources do not support.

Spark cannot write files with custom names, and its listings exclude hidden and empty files.
The ``*_task`` functions cover these cases. Each runs under ``mapInArrow`` and streams its data.
"""

from __future__ import annotations

import hashlib
import itertools
import operator
import os
import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

S3_SCHEMES = ("s3", "s3a")
LISTING_PAGE_ROWS = 4096
_READ_BYTES = 4 * 2**20

LISTING_DDL = (
    "kind string, path string, size_bytes bigint, modified_at timestamp, error string"
)
_LISTING_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "error": pa.string(),
    }
)
WRITE_RESULT_DDL = "files bigint"
DIGEST_DDL = "path string, size_bytes bigint, content_sha256 string"


@dataclass(frozen=True)
class TaskFolder:
    """A fully qualified folder URI with the options that a task needs to open it."""

    uri: str
    s3_options: dict[str, str] = field(default_factory=dict, repr=False)

    def open(self) -> tuple[pafs.FileSystem, str]:
        """Return the file system and the folder's path within it."""
        scheme, _, location = self.uri.partition(":")
        if scheme == "file":
            return pafs.LocalFileSystem(), "/" + location.strip("/")
        if scheme in S3_SCHEMES:
            return pafs.S3FileSystem(**self.s3_options), location.strip("/")
        return pafs.FileSystem.from_uri(self.uri)


def list_task(folder: TaskFolder, batches: Batches) -> Batches:
    """List the direct children of each relative ``path`` (empty, or ending in ``/``).

    Yields rows of kind ``file`` or ``folder`` in batches of bounded size. Size lookups that need an
    extra call are deferred to :func:`size_task`. A path that cannot be listed produces one row of
    kind ``missing`` or ``unreadable``.
    """
    file_system, root = folder.open()
    parents = (parent for batch in batches for parent in batch["path"].to_pylist())
    rows = (
        row for parent in parents for row in _list_children(file_system, root, parent)
    )
    for page in itertools.batched(rows, LISTING_PAGE_ROWS):
        yield pa.RecordBatch.from_pylist(page, schema=_LISTING_SCHEMA)


def size_task(folder: TaskFolder, batches: Batches) -> Batches:
    """Fetch the file sizes that :func:`list_task` deferred. Missing files get kind ``other``."""
    file_system, root = folder.open()
    for batch in batches:
        needs_size = pc.and_(
            pc.equal(batch["kind"], "file"), batch["size_bytes"].is_null()
        )
        yield batch.filter(pc.invert(needs_size)).cast(_LISTING_SCHEMA)
        paths = batch["path"].filter(needs_size).to_pylist()
        infos = file_system.get_file_info([f"{root}/{path}" for path in paths])
        yield pa.RecordBatch.from_pylist(
            list(map(_to_listing_row, paths, infos)), _LISTING_SCHEMA
        )


def _list_children(
    file_system: pafs.FileSystem, root: str, parent: str
) -> Iterator[dict[str, object]]:
    try:
        if isinstance(file_system, pafs.LocalFileSystem):
            with os.scandir(f"{root}/{parent}") as entries:
                for entry in entries:
                    kind, suffix = ("folder", "/") if entry.is_dir() else ("file", "")
                    yield {"kind": kind, "path": parent + entry.name + suffix}
        else:
            for child in file_system.get_file_info(
                pafs.FileSelector(f"{root}/{parent}")
            ):
                yield _to_listing_row(parent + child.base_name, child)
    except OSError as error:
        kind = "missing" if isinstance(error, FileNotFoundError) else "unreadable"
        yield {"kind": kind, "path": parent, "error": str(error)}


def _to_listing_row(path: str, found: pafs.FileInfo) -> dict[str, object]:
    if found.type == pafs.FileType.Directory:
        return {"kind": "folder", "path": f"{path}/"}
    kind = "file" if found.is_file else "other"
    return {
        "kind": kind,
        "path": path,
        "size_bytes": found.size,
        "modified_at": found.mtime,
    }


def write_task(folder: TaskFolder, batches: Batches, staging: str) -> Batches:
    """Write the ``content`` of consecutive rows with the same relative ``path`` as one file."""
    by_path = itertools.groupby(
        _concat_content_by_path(batches), key=operator.itemgetter(0)
    )
    yield _store(
        folder,
        staging,
        ((path, (chunk for _, chunk in group)) for path, group in by_path),
    )


def copy_task(
    folder: TaskFolder, batches: Batches, staging: str, origin: TaskFolder
) -> Batches:
    """Copy each relative ``path`` under ``origin`` to its ``stored_name``, one block at a time."""
    file_system, root = origin.open()
    rows = (row for batch in batches for row in batch.to_pylist())
    files = (
        (row["stored_name"], _read_blocks(file_system, f"{root}/{row['path']}"))
        for row in rows
    )
    yield _store(folder, staging, files)


def _store(
    folder: TaskFolder, staging: str, files: Iterable[tuple[str, Iterable[bytes]]]
) -> pa.RecordBatch:
    """Write each file to the ``staging`` subfolder, move it into place, and return the file count.

    Staging ensures that readers never see partial files and that failed tasks are safe to retry.
    """
    file_system, root = folder.open()
    created_dirs = set()
    count = 0
    for path, chunks in files:
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"{path!r} does not name a file inside the folder")
        target = f"{root}/{path}"
        parent = posixpath.dirname(target)
        if parent not in created_dirs:
            file_system.create_dir(parent)
            created_dirs.add(parent)
        temp_path = f"{root}/{staging}/{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)
        file_system.move(temp_path, target)
        count += 1
    return pa.RecordBatch.from_pydict({"files": [count]})


def _read_blocks(file_system: pafs.FileSystem, path: str) -> Iterator[bytes]:
    with file_system.open_input_stream(path, compression=None) as stream:
        while block := stream.read(_READ_BYTES):
            yield block


def _concat_content_by_path(batches: Batches) -> Iterator[tuple[str, pa.Buffer]]:
    """Concatenate each batch's consecutive same-path rows in Arrow to avoid per-row Python work."""
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), runs.run_ends])
        parts = pa.ListArray.from_arrays(offsets, batch["content"])
        joined = pc.binary_join(parts, pa.scalar(b"", batch["content"].type))
        yield from zip(runs.values.to_pylist(), (chunk.as_buffer() for chunk in joined))


def digest_task(folder: TaskFolder, batches: Batches) -> Batches:
    """Compute the size and SHA-256 digest of each relative ``path`` by reading the whole file."""
    file_system, root = folder.open()
    for batch in batches:
        sizes, digests = [], []
        for path in batch["path"].to_pylist():
            size, digest = 0, hashlib.sha256()
            for block in _read_blocks(file_system, f"{root}/{path}"):
                size += len(block)
                digest.update(block)
            sizes.append(size)
            digests.append(digest.hexdigest())
        yield pa.RecordBatch.from_arrays(
            [
                batch["path"],
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.string()),
            ],
            names=["path", "size_bytes", "content_sha256"],
        )
