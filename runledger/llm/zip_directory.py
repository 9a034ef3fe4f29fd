"""Reading the directory of a ZIP file by ranges, ZIP64 included, without extracting anything."""

from __future__ import annotations

from struct import unpack, unpack_from
from typing import NamedTuple

END, END64, LOCATOR64, ENTRY = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02"
LARGEST_END = 22 + 0xFFFF  # end record with the longest comment


class Member(NamedTuple):
    name: str
    stored: bool  # kept as it is, so that its bytes can be read in place
    size: int
    header: int  # where its local header starts


def read_directory(file) -> list[Member]:
    """The members of the ZIP in ``file`` (seekable, binary), from its central directory."""
    size = file.seek(0, 2)
    tail_at = max(0, size - LARGEST_END - 20)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    length, start = unpack_from("<II", tail, end + 12)
    if tail[max(0, end - 20) : end][:4] == LOCATOR64:
        file.seek(unpack_from("<Q", tail, end - 12)[0])
        record = file.read(56)
        if record[:4] != END64:
            raise ValueError("damaged ZIP file: no ZIP64 end record")
        length, start = unpack_from("<QQ", record, 40)
    file.seek(start)
    directory = file.read(length)
    members, at = [], 0
    while directory[at : at + 4] == ENTRY:
        flags, method = unpack_from("<HH", directory, at + 8)
        packed, full, n_name, n_extra, n_comment = unpack_from("<IIHHH", directory, at + 20)
        header = unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra, at = directory[at + 46 + n_name : at + 46 + n_name + n_extra], at + 46 + n_name + n_extra + n_comment
        while len(extra) >= 4:
            kind, n = unpack_from("<HH", extra)
            if kind == 1:  # the 64-bit values of those fields that are full, in this order
                wide = iter(unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                full, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            extra = extra[4 + n :]
        members.append(Member(name, method == 0, full, header))
    return members


def data_start(file, member: Member) -> int:
    """Where the bytes of ``member`` start in the ZIP file."""
    file.seek(member.header + 26)
    n_name, n_extra = unpack("<HH", file.read(4))
    return member.header + 30 + n_name + n_extra
