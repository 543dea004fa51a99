"""Read ZIP archives stored in a binary column without extracting them to disk."""

import hashlib
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from gleanery.functions import parts
from gleanery.functions.batched import flat_map_rows, map_rows

# A task holds many copies of an inline table in memory, so larger members are streamed in parts instead.
MAX_MEMBER_BYTES = 8 << 20

# Raised for truncated, corrupt or encrypted archives and unsupported compression methods.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
_MEMBER_SCHEMA = "struct<csv_members: int, path: string, byte_count: bigint, sha256: string, content: binary>"


def _list_csv_paths(archive: zipfile.ZipFile) -> list[str]:
    return sorted(
        {path for path in archive.namelist() if path.endswith(".csv")},
        key=lambda path: path.split("/"),
    )


def read_first_csv(body: bytes, max_bytes: int = MAX_MEMBER_BYTES) -> tuple | None:
    """Return the CSV member count and the first member's path, size, checksum and content.

    Returns None if any part of the archive is unreadable. A member over ``max_bytes`` is streamed; its content is None.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(body)) as archive:
            if archive.testzip() is not None:
                return None
            if not (paths := _list_csv_paths(archive)):
                return 0, None, None, None, None
            with archive.open(first_path := paths[0]) as member:
                head = member.read(max_bytes)
                checksum = hashlib.file_digest(
                    member, lambda: hashlib.sha256(head)
                ).hexdigest()
                size = member.tell()
            return (
                len(paths),
                first_path,
                size,
                checksum,
                head if size <= max_bytes else None,
            )
    except _ARCHIVE_READ_ERRORS:
        return None


def first_csv_member(body: Column | str, with_content: bool = True) -> Column:
    """Return ``struct<csv_members, path, byte_count, sha256, content>`` for the first ``.csv`` file in path order.

    The struct is null for an unreadable archive, and ``content`` is null for a member over ``MAX_MEMBER_BYTES``.
    """
    return map_rows(
        read_first_csv,
        _MEMBER_SCHEMA,
        body,
        lit(MAX_MEMBER_BYTES if with_content else 0),
    )


def _split_at_line_boundaries(member: io.BufferedIOBase, size: int) -> Iterator[bytes]:
    buffer = bytearray()
    while chunk := member.read(size):
        end = max(chunk.rfind(b"\n"), chunk.rfind(b"\r")) + 1
        if end:
            yield bytes(buffer + chunk[:end])
            buffer.clear()
        buffer += chunk[end:]
    if buffer:
        yield bytes(buffer)


def _read_parts(table_id: int, body: bytes, size: int) -> Iterator[tuple[int, tuple]]:
    with zipfile.ZipFile(io.BytesIO(body)) as archive, archive.open(
        _list_csv_paths(archive)[0]
    ) as member:
        for part_no, content in enumerate(_split_at_line_boundaries(member, size)):
            yield len(content), (table_id, part_no, content)


def read_first_csv_parts(archives: DataFrame, id_column: str) -> DataFrame:
    """Read the first ``.csv`` file in each ``body`` as ``table_id, part_no, content``. Each archive must contain one.

    The file is decompressed as a stream and split at line boundaries, so it may be far larger than a task's memory.
    """
    bodies = archives.select(id_column, "body", lit(parts.PART_CHARS))
    return flat_map_rows(
        bodies, _read_parts, "table_id bigint, part_no int, content binary"
    )
