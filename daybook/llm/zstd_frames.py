"""Encode and decode the Zstandard frames of ``.warc.zst`` files.

See "Zstandard Compression for WARC Files 1.0" (IIPC). A file starts with its dictionary in a
skippable frame. Each record follows in its own frame, which allows random access by offset.
"""

import math
import struct
from collections.abc import Iterator, Sequence

import zstandard

# Magic numbers for skippable frames; one value in the range marks the dictionary frame.
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D

_SKIPPABLE_HEADER = struct.Struct("<II")
_MIN_SAMPLES = 32
_READ_BYTES = 8192

EMPTY_FRAME = _SKIPPABLE_HEADER.pack(_SKIPPABLE_MAGIC_RANGE[0], 0)


def train_dictionary(records: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a compression dictionary on ``records``; return empty bytes if there are none."""
    if not records:
        return b""
    samples = list(records) * math.ceil(_MIN_SAMPLES / len(records))
    return zstandard.train_dictionary(max_bytes, samples, k=256, d=8).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the dictionary at the start of a file."""
    return _SKIPPABLE_HEADER.pack(_DICTIONARY_FRAME_MAGIC, len(dictionary)) + dictionary


def create_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor that writes the size, checksum and dictionary id the spec requires."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level, dict_data=compression_dict, write_checksum=True
    )


def read_frames(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield each data frame's offset, compressed size and content. Raise if the file is corrupt."""
    decompressor = zstandard.ZstdDecompressor()
    position = 0
    while position < len(content):
        start = position
        if len(content) - start < _SKIPPABLE_HEADER.size:
            raise ValueError(f"The frame at offset {start} is cut off")
        magic, size = _SKIPPABLE_HEADER.unpack_from(content, start)
        if magic in _SKIPPABLE_MAGIC_RANGE:
            position += _SKIPPABLE_HEADER.size + size
            if position > len(content):
                raise ValueError(f"The frame at offset {start} is cut off")
            if magic == _DICTIONARY_FRAME_MAGIC:
                decompressor = _create_decompressor(content[position - size : position])
            continue
        frame_decoder = decompressor.decompressobj()
        parts = []
        while not frame_decoder.eof:
            chunk = content[position : position + _READ_BYTES]
            if not chunk:
                raise ValueError(f"The frame at offset {start} is cut off")
            parts.append(frame_decoder.decompress(chunk))
            position += len(chunk) - len(frame_decoder.unused_data)
        yield start, position - start, b"".join(parts)


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
