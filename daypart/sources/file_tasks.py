"""Executor-side file listing and reading for cases that Spark's file reader cannot handle.

Spark's reader skips empty files and names that start with ``_`` or ``.``, holds the entire listing in one process,
fails the job on a single corrupt gzip file, and cannot split a large JSON array.
Ordinary files are read here only when there are too many to list in one process.
"""

import codecs
import gzip
import io
import itertools
import json
import os
import re
import sys
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle

from daypart.functions.strict_json import (
    MAX_VARIANT_BYTES,
    STRING_PATTERN,
    UnstorableJsonError,
    record_count,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]
FileOpener = Callable[[], BinaryIO]

# Splits a large, valid UTF-8 file into chunks of roughly the given size, one row per chunk.
FileSplitter = Callable[[FileOpener, int], Iterator[dict]]

# Larger files are split into chunks of roughly this size.
PIECE_BYTES = 8 << 20

# Error codes in order of precedence. A file reports only the first that applies.
BAD_COMPRESSION = "bad_compression"
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"

_ARROW_TIMESTAMP_UTC = pa.timestamp("us", "UTC")
_LISTING_ENTRY_TYPE = pa.struct(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": _ARROW_TIMESTAMP_UTC,
        "is_folder": pa.bool_(),
    }
)
_CHUNK_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": _ARROW_TIMESTAMP_UTC,
        "content": pa.binary(),
        "fault": pa.string(),
        "before": pa.int64(),
        "total": pa.int64(),
    }
)

_GZIP_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)

# Tokens needed to find the top-level array's commas. Complete strings and flat objects are skipped in one match.
_JSON_TOKEN_PATTERN = re.compile(
    rf'\{{(?:[^"{{}}\[\]]++|{STRING_PATTERN})*+\}}|{STRING_PATTERN}|([\[{{])|([\]}}])|(,)|(")'.encode(),
    re.DOTALL,
)


def explore(root: str, budget: int, folders: Batches) -> Batches:
    """Recursively list each directory, yielding the entries in batches.

    Traversal stops descending after ``budget`` entries and yields the unvisited directories for a later pass.
    """

    def walk_directory(start: str) -> Iterator[tuple]:
        pending_dirs, entry_count = deque([start]), 0
        while pending_dirs and entry_count < budget:
            for entry_count, (path, *metadata, is_dir) in enumerate(
                _list_directory(root, pending_dirs.popleft()), entry_count + 1
            ):
                if is_dir and entry_count < budget:
                    pending_dirs.append(path)
                else:
                    yield path, *metadata, is_dir
        yield from ((path, None, None, True) for path in pending_dirs)

    entries = (
        entry
        for batch in folders
        for start in batch["file_path"].to_pylist()
        for entry in walk_directory(start)
    )
    while batch_entries := list(itertools.islice(entries, budget)):
        yield pa.RecordBatch.from_struct_array(
            pa.array(batch_entries, _LISTING_ENTRY_TYPE)
        )


def _list_directory(root: str, directory: str) -> Iterator[tuple]:
    """Yield each entry's path, size, mtime and directory flag. PyArrow lists a remote directory eagerly."""
    if root.startswith("file:"):
        base_path = root.removeprefix("file:")
        with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
            f"{base_path}/{directory}".rstrip("/")
        ) as entries:
            for entry in entries:
                with suppress(FileNotFoundError):
                    status = entry.stat()
                    yield entry.path[
                        len(base_path) + 1 :
                    ], status.st_size, status.st_mtime_ns // 1000, entry.is_dir()
    else:
        fs, base_path = _resolve_remote_filesystem(root)
        for entry in fs.get_file_info(
            FileSelector(f"{base_path}/{directory}".rstrip("/"), allow_not_found=True)
        ):
            yield entry.path[len(base_path) + 1 :], entry.size, (
                entry.mtime_ns or 0
            ) // 1000, entry.type != FileType.File


def _resolve_remote_filesystem(root: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", root), safe=":/@"))


def open_files(cut: FileSplitter, piece_bytes: int, batches: Batches) -> Batches:
    """Decompress and chunk files, read from inline ``content`` or from under ``root``. Missing files are skipped."""
    rows, buffered_bytes = [], 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        try:
            for chunk in _read_file_chunks(partial(_open, file), cut, piece_bytes):
                rows.append(
                    {
                        "file_path": file["file_path"],
                        "modified_at": file["modified_at"],
                        "before": 0,
                    }
                    | chunk
                )
                if (
                    buffered_bytes := buffered_bytes
                    + 100
                    + len(chunk.get("content", b""))
                ) > piece_bytes:
                    yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
                    rows, buffered_bytes = [], 0
        except UnstorableJsonError as error:
            raise UnstorableJsonError(f"{file['file_path']}: {error}") from None
    yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)


def _open(file: dict) -> BinaryIO:
    if file["content"] is not None:
        stream = io.BytesIO(file["content"])
    elif file["root"].startswith("file:"):
        stream = pa.OSFile(f"{file['root'].removeprefix('file:')}/{file['file_path']}")
    else:
        fs, base_path = _resolve_remote_filesystem(file["root"])
        stream = fs.open_input_file(f"{base_path}/{file['file_path']}")
    if not file["file_path"].endswith(".gz"):
        return stream
    if not stream.read(1):
        raise EOFError
    stream.seek(0)
    return gzip.open(stream)


def _read_file_chunks(
    open_text: FileOpener, cut: FileSplitter, piece_bytes: int
) -> Iterator[dict]:
    """Yield a file's chunks, or a single error row.

    Files are accepted or rejected as a whole, so a large file is fully validated before any chunk is yielded.
    """
    decoder = codecs.getincrementaldecoder("utf-8")()
    error_code = None
    try:
        with open_text() as text:
            first_block = block = text.read(piece_bytes + 1)
            while len(first_block) > piece_bytes and block:
                next_block = text.read(piece_bytes)
                try:
                    decoder.decode(block, final=not next_block)
                except UnicodeDecodeError:
                    error_code = BAD_UTF8
                block = next_block
    except _GZIP_ERRORS:
        error_code = BAD_COMPRESSION
    except FileNotFoundError:
        return
    if error_code:
        yield {"fault": error_code}
    elif len(first_block) <= piece_bytes:
        yield {"content": first_block}
    else:
        yield from cut(open_text, piece_bytes)


def line_pieces(open_text: FileOpener, piece_bytes: int) -> Iterator[dict]:
    """Yield chunks of complete lines.

    The last line of each read is carried over to the next, since the line or its terminator may be incomplete.
    """
    remainder, line_offset = b"", 0
    with open_text() as text:
        while block := text.read(piece_bytes):
            *lines, remainder = (remainder + block).splitlines(keepends=True)
            yield {"content": b"".join(lines), "before": line_offset}
            line_offset += len(lines)
    yield {"content": remainder, "before": line_offset}


def json_pieces(open_text: FileOpener, piece_bytes: int) -> Iterator[dict]:
    """Validate the entire file, then yield JSON arrays of complete records. A malformed file yields one error row."""
    offsets = [0]
    with open_text() as text:
        for chunk in split_json_array(text, piece_bytes):
            if (count := record_count(chunk.decode())) is None:
                yield {"fault": BAD_JSON}
                return
            offsets.append(offsets[-1] + count)
    with open_text() as text:
        for chunk, record_offset in zip(
            split_json_array(text, piece_bytes), offsets[:-1], strict=True
        ):
            yield {"content": chunk, "before": record_offset, "total": offsets[-1]}


def split_json_array(
    text: BinaryIO, piece_bytes: int, longest: int = MAX_VARIANT_BYTES
) -> Iterator[bytes]:
    """Split a JSON array into arrays of roughly ``piece_bytes``. All chunks parse only if the entire input does.

    Only syntax errors that splitting would hide are checked here, and they yield an empty (so invalid) chunk.
    Raises ``UnstorableJsonError`` if a record exceeds ``longest`` bytes and is well-formed up to that point.
    """
    buffer, was_split = text.read(piece_bytes), False
    while block := text.read(piece_bytes):
        if comma_index := _find_last_top_level_comma(buffer):
            yield _require_nonempty_chunk(buffer[:comma_index] + b"]")
            buffer = b"[" + buffer[comma_index + 1 :]
            was_split = True
        if len(buffer) > longest:
            if not _is_malformed_prefix(buffer):
                raise UnstorableJsonError(
                    f"A record is longer than the {longest} bytes that a variant can hold."
                )
            yield b""
            return
        buffer += block
    yield _require_nonempty_chunk(buffer) if was_split else buffer


def _is_malformed_prefix(start: bytes) -> bool:
    """Return whether a JSON prefix has a syntax error that is not caused by truncation."""
    try:
        json.loads(start.decode(errors="ignore"), object_pairs_hook=len, parse_int=len)
    except json.JSONDecodeError as error:
        return not error.msg.startswith("Unterminated string") and error.pos < len(
            error.doc
        ) - len("\\u0000\\u0000")
    return False


def _require_nonempty_chunk(chunk: bytes) -> bytes:
    """Replace an empty array, which indicates a stray comma, with empty bytes so that parsing fails."""
    return b"" if re.match(rb"\s*\[\s*\]", chunk) else chunk


def _find_last_top_level_comma(text: bytes) -> int | None:
    if not re.match(rb"\s*\[", text):
        return None
    last_comma_index, depth = None, 0
    for token in _JSON_TOKEN_PATTERN.finditer(text):
        open_bracket, close_bracket, comma, unterminated_string = token.groups()
        if unterminated_string:
            break
        depth += bool(open_bracket) - bool(close_bracket)
        if comma and depth == 1:
            last_comma_index = token.start()
    return last_comma_index
