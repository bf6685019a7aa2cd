"""Archives cut into ranges: every member is read once. All made up here."""

from __future__ import annotations

import io
import zipfile

import pytest
from bomlens.sources.zip_folder import OPEN_BYTES, read_members, shares


def _archive(n: int) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("sub/", b"")
        for i in range(n):
            zf.writestr(zipfile.ZipInfo(f"sub/{i}.xlsx", (2024, 1, 2, 3, 4, 6)), bytes([i % 256]) * (i * 37 % 900))
        zf.writestr("__MACOSX/x.xlsx", b"x")
        zf.writestr("note.txt", b"x")
    return buf.getvalue()


def test_empty_folder(spark, tmp_path):
    assert read_members(spark, str(tmp_path)).collect() == []


def test_small_archives_share_a_task():
    size = 10 * OPEN_BYTES
    many = [(f"{i}", f"{i}", 0) for i in range(1000)]
    assert len(shares(many, size)) < 1000 / 5
    [first, second, third] = shares([("a", "a", 2 * size + 1)], size)
    assert [p.ranges[0].end for p in (first, second, third)] == [size, 2 * size, None]
