"""The framing of ``.warc.zst`` files: an optional dictionary frame, then one frame per record."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers from RFC 8878, plus the skippable-frame magic that WARC uses for the dictionary.
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
DICTIONARY_MAGIC = struct.pack("<I", 0xEC30A437)
SKIPPABLE_MAGICS = {struct.pack("<I", 0x184D2A50 + variant) for variant in range(16)}
DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)

_MAX_DICTIONARY_BYTES = 32 << 20
_RUN_LENGTH_BLOCK = 1
_TRUNCATED_FRAME_MESSAGE = "the file ends inside a frame"


class ArchiveError(ValueError):
    """Raised when part of an archive is malformed."""


class Frame(NamedTuple):
    """A frame's location in its file, with its decompressed content or an error message."""

    offset: int
    size: int
    content: bytes | None
    error: str | None = None


class Split(NamedTuple):
    """A frame-aligned byte range, with the offset of the last dictionary frame before it."""

    start: int
    end: int
    dictionary_at: int | None = None


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build an archive's leading skippable frame, which contains the compressed dictionary."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(compressed)) + compressed


def plan_splits(stream: BinaryIO, split_bytes: int) -> Iterator[Split]:
    """Split a file at frame boundaries, ending each split once it reaches ``split_bytes``.

    The scan follows the lengths in the headers without decompressing records. Unlike a magic number
    search, it does not match archives nested in a payload. If the framing is corrupt, the last
    split covers the rest of the file and the error is reported when that split is read.
    """
    file_bytes = stream.seek(0, io.SEEK_END)
    remaining = Split(0, file_bytes)
    offset = 0
    dictionary_offset = None
    with suppress(ArchiveError, zstandard.ZstdError):
        while file_bytes - remaining.start > split_bytes:
            magic, size = _scan_frame(stream, offset, file_bytes)
            if magic == DICTIONARY_FRAME_MAGIC:
                _load_decompressor(stream, offset)
                dictionary_offset = offset
            offset += size
            if offset - remaining.start >= split_bytes:
                yield remaining._replace(end=offset)
                remaining = Split(offset, file_bytes, dictionary_offset)
    if remaining.start < remaining.end:
        yield remaining


def read_frames(
    stream: BinaryIO, max_bytes: int, split: Split | None = None
) -> Iterator[Frame]:
    """Decompress each data frame of a file or split using the preceding dictionary.

    Frame boundaries are read from block headers before loading, so a frame that fails its checksum
    or exceeds ``max_bytes`` (compressed or decompressed) does not affect the others. If the framing
    is corrupt, the last frame yielded reports the error. Other skippable frames are ignored.
    """
    offset, end, dictionary_offset = split or Split(0, stream.seek(0, io.SEEK_END))
    try:
        decoder = _load_decompressor(stream, dictionary_offset)
        while offset < end:
            magic, size = _scan_frame(stream, offset, end)
            if magic == FRAME_MAGIC:
                try:
                    compressed = _read_frame_bytes(stream, offset, size, max_bytes)
                    yield Frame(
                        offset, size, _decompress_frame(decoder, compressed, max_bytes)
                    )
                except ArchiveError as error:
                    yield Frame(offset, size, None, str(error))
            elif magic == DICTIONARY_FRAME_MAGIC:
                decoder = _load_decompressor(stream, offset)
            offset += size
    except (ArchiveError, zstandard.ZstdError) as error:
        yield Frame(offset, 0, None, f"{error}; the rest of the file is unreadable")


def _scan_frame(stream: BinaryIO, offset: int, end: int) -> tuple[bytes, int]:
    """Return the magic number and size of the frame at ``offset``, reading only its headers."""
    stream.seek(offset)
    magic = _read_exact(stream, 4)
    if magic == FRAME_MAGIC:
        size = _find_frame_end(stream, end) - offset
    elif magic in SKIPPABLE_MAGICS:
        size = 8 + int.from_bytes(_read_exact(stream, 4), "little")
    else:
        raise ArchiveError("no Zstandard frame starts here")
    if offset + size > end:
        raise ArchiveError(_TRUNCATED_FRAME_MESSAGE)
    return magic, size


def _find_frame_end(stream: BinaryIO, limit: int) -> int:
    """Find the end of the frame whose magic number was just read, never seeking past ``limit``."""
    header = FRAME_MAGIC + _read_exact(stream, 1)
    header += _read_exact(stream, zstandard.frame_header_size(header) - len(header))
    position, is_last = stream.tell(), False
    while not is_last:
        if position >= limit:
            raise ArchiveError(_TRUNCATED_FRAME_MESSAGE)
        stream.seek(position)
        block_header = int.from_bytes(_read_exact(stream, 3), "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        size = block_header >> 3
        position += 3 + (1 if block_type == _RUN_LENGTH_BLOCK else size)
    return position + 4 * zstandard.get_frame_parameters(header).has_checksum


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size)
    if len(content) < size:
        raise ArchiveError(_TRUNCATED_FRAME_MESSAGE)
    return content


def _read_frame_bytes(
    stream: BinaryIO, offset: int, size: int, max_bytes: int
) -> bytes:
    _check_frame_size(size, max_bytes)
    stream.seek(offset)
    return _read_exact(stream, size)


def _check_frame_size(size: int, max_bytes: int) -> None:
    if size > max_bytes:
        raise ArchiveError(f"the frame holds more than {max_bytes:,} bytes")


def _decompress_frame(
    decoder: zstandard.ZstdDecompressor, data: bytes, max_bytes: int
) -> bytes:
    try:
        _check_frame_size(zstandard.frame_content_size(data), max_bytes)
        return decoder.decompress(data, max_output_size=max_bytes)
    except zstandard.ZstdError as error:
        # Use a fixed message: the decoder's error depends on earlier frames, so it varies by split.
        causes = "it is damaged, too large or lacks its dictionary"
        raise ArchiveError(f"the frame cannot be decoded: {causes}") from error


def _load_decompressor(
    stream: BinaryIO, offset: int | None
) -> zstandard.ZstdDecompressor:
    """Create a decompressor, using the dictionary frame at ``offset`` if given."""
    if offset is None:
        return zstandard.ZstdDecompressor()
    stream.seek(offset + 4)
    size = int.from_bytes(_read_exact(stream, 4), "little")
    content = _read_frame_bytes(stream, offset + 8, size, _MAX_DICTIONARY_BYTES)
    if content.startswith(FRAME_MAGIC):
        content = _decompress_frame(
            zstandard.ZstdDecompressor(), content, _MAX_DICTIONARY_BYTES
        )
    if not content.startswith(DICTIONARY_MAGIC):
        raise ArchiveError("the dictionary frame holds no dictionary")
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))
