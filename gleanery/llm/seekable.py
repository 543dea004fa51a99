"""Read and write the Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard tool can read these files sequentially. The seek table allows random access to individual frames.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import xxhash
import zstandard

from gleanery.errors import GleaneryError

# Constants defined by the seekable format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class DamagedArchiveError(GleaneryError):
    """Raised when an archive is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Writes frames to a stream and appends the seek table on :meth:`finish`."""

    def __init__(self, stream: pa.NativeFile, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> int:
        """Write ``content`` as an independent compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )
        return len(self._entries) - 1

    def finish(self) -> None:
        """Append the seek table."""
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Loads the seek table from the end of a file, then fetches any frame with a single range read."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_size = struct.calcsize(_FOOTER)
        entry_size = struct.calcsize(_ENTRY)
        footer_offset = max(0, file.size() - footer_size)
        n_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(footer_size, footer_offset).ljust(footer_size)
        )
        if (flags, magic) != (
            _HAS_CHECKSUMS,
            _SEEKABLE_MAGIC,
        ) or n_frames * entry_size > footer_offset:
            raise DamagedArchiveError(
                "The file does not end in a seek table with checksums."
            )
        seek_table = file.read_at(
            n_frames * entry_size, footer_offset - n_frames * entry_size
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._entries = list(struct.iter_unpack(_ENTRY, seek_table))
        self._starts = list(
            accumulate(
                (compressed_size for compressed_size, _, _ in self._entries), initial=0
            )
        )

    def __len__(self) -> int:
        return len(self._entries)

    def read(self, index: int) -> bytes:
        """Return the decompressed content of a frame after verifying its checksum."""
        compressed_size, size, checksum = self._entries[index]
        try:
            content = self._decompressor.decompress(
                self._file.read_at(compressed_size, self._starts[index]), size
            )
        except zstandard.ZstdError as error:
            raise DamagedArchiveError(
                f"Frame {index} cannot be decompressed."
            ) from error
        if _checksum(content) != checksum:
            raise DamagedArchiveError(
                f"Frame {index} does not match its entry in the seek table."
            )
        return content
