"""Read members of a ZIP package by byte ranges, without unpacking it.

The directory at the end of the package, in its plain or its 64-bit form,
says where each member lies. Stored members can then be read in part.
"""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

_END, _END64_AT, _END64, _ENTRY, _LOCAL = b"PK\5\6", b"PK\6\7", b"PK\6\6", b"PK\1\2", b"PK\3\4"
_FULL32, _FULL16 = 0xFFFFFFFF, 0xFFFF


class Member(NamedTuple):
    stored: bool
    size: int
    header: int


def _read(file: BinaryIO, start: int, size: int) -> bytes:
    file.seek(start)
    data = file.read(size)
    if len(data) != size:
        raise ValueError("the package ends before its directory says")
    return data


def members(file: BinaryIO) -> dict[str, Member]:
    """The members in the package's directory by name."""
    total = file.seek(0, 2)
    total = file.tell() if total is None else total
    tail_at = max(0, total - 22 - _FULL16)
    tail = _read(file, tail_at, total - tail_at)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("not a ZIP package")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == _END64_AT:
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        wide = _read(file, at, 56)
        if wide[:4] != _END64:
            raise ValueError("broken 64-bit directory")
        count, size, start = struct.unpack_from("<QQQ", wide, 32)
    directory, at, found = _read(file, start, size), 0, {}
    for _ in range(count):
        if directory[at:at + 4] != _ENTRY:
            raise ValueError("broken directory entry")
        (method,) = struct.unpack_from("<H", directory, at + 10)
        packed, plain = struct.unpack_from("<II", directory, at + 20)
        names, extras, comments = struct.unpack_from("<HHH", directory, at + 28)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + names].decode()
        extra = directory[at + 46 + names:at + 46 + names + extras]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:  # holds, in this order, the numbers that are too large for 32 bits
                numbers = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                plain = next(numbers) if plain == _FULL32 else plain
                packed = next(numbers) if packed == _FULL32 else packed
                header = next(numbers) if header == _FULL32 else header
            extra = extra[4 + length:]
        found[name] = Member(method == 0, packed, header)
        at += 46 + names + extras + comments
    return found


def data_start(file: BinaryIO, member: Member) -> int:
    """Where a stored member's bytes begin in the package."""
    if not member.stored:
        raise ValueError("only stored members can be read by range")
    local = _read(file, member.header, 30)
    if local[:4] != _LOCAL:
        raise ValueError("broken member header")
    return member.header + 30 + sum(struct.unpack_from("<HH", local, 26))


def read_range(file: BinaryIO, start: int, size: int) -> bytes:
    return _read(file, start, size)
