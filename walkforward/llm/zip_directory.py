"""Find the members of ZIP packages from their directories alone."""

from __future__ import annotations

import io
import struct
from typing import NamedTuple

import pyarrow as pa

#: A package ends with this record of 22 bytes and a comment of up to 65,535.
_END, _END_SIZE, _MOST_COMMENT = b"PK\x05\x06", 22, 65_535
_END64_LOCATOR, _LOCATOR_SIZE, _END64, _ENTRY, _LOCAL = b"PK\x06\x07", 20, b"PK\x06\x06", b"PK\x01\x02", b"PK\x03\x04"
#: Values that say "see the ZIP64 field", and the id of that field.
_SEE64_LONG, _SEE64_COUNT, _FIELD64 = 0xFFFFFFFF, 0xFFFF, 1


class Member(NamedTuple):
    """A file in a package: where its bytes start, how many there are, and whether they are stored as they were."""

    name: str
    start: int
    length: int
    stored: bool


def read_members(file: pa.NativeFile) -> list[Member]:
    """The members of the open package ``file``; only its directories and the members' headers are read.

    Raises ValueError where the file is no package or its directory is broken.
    """
    size = file.size()
    tail_at = max(0, size - _END_SIZE - _MOST_COMMENT - _LOCATOR_SIZE)
    tail = file.read_at(size - tail_at, tail_at)
    at = tail.rfind(_END)
    if at < 0 or len(tail) < at + _END_SIZE:
        raise ValueError("not a ZIP package: it has no end record")
    count, length, start = struct.unpack_from("<HII", tail, at + 10)
    if _SEE64_COUNT == count or _SEE64_LONG in (length, start):
        if at < _LOCATOR_SIZE or not tail.startswith(_END64_LOCATOR, at - _LOCATOR_SIZE):
            raise ValueError("broken ZIP package: its ZIP64 end record is missing")
        record = file.read_at(56, struct.unpack_from("<Q", tail, at - 12)[0])
        if not record.startswith(_END64):
            raise ValueError("broken ZIP package: its ZIP64 end record is not where it should be")
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, members, at = file.read_at(length, start), [], 0
    for _ in range(count):
        if not directory.startswith(_ENTRY, at):
            raise ValueError("broken ZIP package: its directory has fewer entries than it says")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, plain, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size]
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        # The ZIP64 field holds, in this order, only those of the three values that did not fit.
        wide = iter(_wide_values(extra))
        plain, packed, header = (next(wide) if value == _SEE64_LONG else value for value in (plain, packed, header))
        # A member's own header may have extra fields of another length than its entry.
        own = file.read_at(30, header)
        if not own.startswith(_LOCAL):
            raise ValueError(f"broken ZIP package: {name!r} is not where its directory says")
        members.append(Member(name.decode("utf-8" if flags & 0x800 else "cp437"), header + 30 + sum(struct.unpack_from("<HH", own, 26)), packed, method == 0))
        at += 46 + name_size + extra_size + comment_size
    return members


def _wide_values(extra: bytes) -> tuple[int, ...]:
    """The 64-bit values of an entry's ZIP64 field, if it has one."""
    at = 0
    while at + 4 <= len(extra):
        field, size = struct.unpack_from("<HH", extra, at)
        if field == _FIELD64:
            return struct.unpack_from(f"<{size // 8}Q", extra, at + 4)
        at += 4 + size
    return ()


class Span(io.RawIOBase):
    """A range of an open file as a stream, read as far as it is asked for."""

    def __init__(self, file: pa.NativeFile, start: int, length: int) -> None:
        self._file, self._at, self._end = file, start, start + length

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        part = self._file.read_at(min(len(buffer), self._end - self._at), self._at)
        buffer[:len(part)] = part
        self._at += len(part)
        return len(part)
