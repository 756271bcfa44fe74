"""Where the members of a ZIP package lie, read from its directories alone."""

from __future__ import annotations

import re
import struct
from typing import BinaryIO, NamedTuple

import pyarrow.fs

# Records of the format: end of the directory, its ZIP64 locator and ZIP64 form, and a member's
# entry in the directory. Fields that are full (all bits set) stand in a ZIP64 record instead.
END, LOCATOR, END64, ENTRY = (struct.Struct(form) for form in ("<4s4H2LH", "<4sLQL", "<4sQ2H2L4Q", "<4s6H3L5H2L"))
FULL16, FULL32 = 0xFFFF, 0xFFFFFFFF
STORED, DEFLATED = 0, 8


class Member(NamedTuple):
    """A file of the package; `size` bytes of it lie at `start`."""
    name: str
    method: int
    size: int
    start: int


def file_at(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path for a URI or an absolute path."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def read_at(file: BinaryIO, start: int, size: int) -> bytes:
    file.seek(start)
    data = file.read(size)
    if len(data) < size:
        raise ValueError(f"package ends within {size} bytes at {start}")
    return data


def _directory(file: BinaryIO, size: int) -> tuple[int, int, int]:
    """Start, size and number of entries of the directory."""
    tail_size = min(size, END.size + FULL16)
    tail = read_at(file, size - tail_size, tail_size)
    at = tail.rfind(b"PK\5\6")
    # a comment may hold the same four bytes; the real record ends with the file
    while at >= 0 and (len(tail) - at < END.size or at + END.size + END.unpack_from(tail, at)[-1] != len(tail)):
        at = tail.rfind(b"PK\5\6", 0, at)
    if at < 0:
        raise ValueError("not a ZIP package: it has no end of directory")
    _, _, _, _, entries, length, start, _ = END.unpack_from(tail, at)
    if FULL16 == entries or FULL32 in (length, start):
        name, _, place, _ = LOCATOR.unpack(read_at(file, size - tail_size + at - LOCATOR.size, LOCATOR.size))
        if name == b"PK\6\7":
            *_, entries, length, start = END64.unpack(read_at(file, place, END64.size))
    return start, length, entries


def _full_fields(extra: bytes, size: int, packed: int, start: int) -> tuple[int, int]:
    """Packed size and start of an entry, taken from its ZIP64 field where they are full."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            large = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            size, packed, start = (next(large) if value == FULL32 else value for value in (size, packed, start))
        at += 4 + length
    return packed, start


def members(file: BinaryIO, size: int) -> list[Member]:
    """All members of a package of `size` bytes."""
    start, length, entries = _directory(file, size)
    directory, at, found = read_at(file, start, length), 0, []
    for _ in range(entries):
        (_, _, _, _, method, _, _, _, packed, full, name_size, extra_size, note_size, _, _, _,
         header) = ENTRY.unpack_from(directory, at)
        at += ENTRY.size
        name = directory[at:at + name_size].decode()
        packed, header = _full_fields(directory[at + name_size:at + name_size + extra_size], full, packed, header)
        at += name_size + extra_size + note_size
        # the member's own header repeats its name and has extra fields of another length
        own_name, own_extra = struct.unpack("<2H", read_at(file, header + 26, 4))
        found.append(Member(name, method, packed, header + 30 + own_name + own_extra))
    return found
