"""Fingerprints of texts that compress alike.

A Lempel-Ziv compressor cuts a text into phrases, each the longest one met
before plus one byte. Texts that share passages share phrases, so the share of
common phrases tells how well one text would help to compress the other,
without looking for common words or lines.

The fingerprint samples the phrase set by minimum hashes. The hashes lie on a
ring, and each of N_POINTS fixed points keeps one byte of the first hash it
meets going up: the smallest, counted from that point. Two sets keep the same
one as often as they overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bomlens.llm.frames import small_batches
from bomlens.llm.words import byte_range_hashes

N_POINTS = 128

_POINTS = np.arange(N_POINTS, dtype=np.uint64) * np.uint64(2**64 // N_POINTS)


def _parse(data: bytes, begin: int, known: dict[int, int], at: int) -> tuple[list[int], int, list[int]]:
    """Go on with a parse from byte ``begin``, ``at`` a phrase begun before.

    ``known`` has the number of each phrase by the number of the one it extends
    plus its last byte; numbers are multiples of 256. Returns the ends of the
    phrases found, the phrase begun last, and the keys added to ``known``."""
    ends, added = [], []
    new = len(known) << 8
    for end, byte in enumerate(data[begin:], begin + 1):
        step = at + byte
        if step in known:
            at = known[step]
        else:
            new += 256
            known[step] = new
            added.append(step)
            ends.append(end)
            at = 0
    return ends, at, added


def _common_start(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` have in common from the start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def phrase_ends(text: bytes, *versions: bytes) -> list[list[int]]:
    """Where the phrases of ``text`` end, and those of each of its ``versions``.
    What a version has in common with the text from the start is parsed once."""
    shared = min((_common_start(text, v) for v in versions), default=len(text))
    known: dict[int, int] = {}
    start, at, _ = _parse(text[:shared], 0, known, 0)
    found = []
    for data in (text, *versions):
        ends, _, added = _parse(data, shared, known, at)
        for step in added:
            del known[step]
        found.append(start + ends)
    return found


def fingerprints(text: str | None, *versions: str | None) -> list[str]:
    """The fingerprints of a whole text and of ``versions`` of it, in hex; "" for
    a null or empty one. They are the same one by one, but versions that begin
    like the text are found faster together with it."""
    texts = [(t or "").encode() for t in (text, *versions)]
    found = []
    for data, ends in zip(texts, phrase_ends(*texts), strict=True):
        if not ends:
            found.append("")
            continue
        hashes = np.sort(byte_range_hashes(data, np.array([0, *ends[:-1]]), np.array(ends)))
        met = hashes[np.searchsorted(hashes, _POINTS) % len(hashes)]
        found.append((met & np.uint64(255)).astype(np.uint8).tobytes().hex())
    return found


def likeness(a: Sequence[str], b: Sequence[str]) -> np.ndarray:
    """The estimated overlap of two texts' phrases, 0 to 1, from their
    fingerprints. Two empty texts are alike, an empty one is like no other."""
    out = np.array([float(x == y) for x, y in zip(a, b, strict=True)])
    both = np.array([bool(x and y) for x, y in zip(a, b)], bool)
    if both.any():
        sides = [
            np.frombuffer(bytes.fromhex("".join(f for f, use in zip(side, both) if use)), np.uint8)
            for side in (a, b)
        ]
        same = (sides[0] == sides[1]).reshape(-1, N_POINTS).mean(axis=1)
        # One byte agrees by chance in one of 256 places.
        out[both] = np.clip((same - 1 / 256) / (255 / 256), 0, 1)
    return out


@F.pandas_udf(T.StringType())
def phrase_fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of each text of a column."""
    return texts.map(lambda text: fingerprints(text)[0])


@F.pandas_udf(T.DoubleType())
def fingerprint_likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """:func:`likeness` of two fingerprint columns."""
    return pd.Series(likeness(a, b))


def document_prints(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``fingerprint`` of each whole text.

    A null or empty text has the fingerprint "", equal texts have equal ones.
    Only ``text`` is read; all columns stay, but for one that is already called
    ``fingerprint``, which is replaced. An empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    return docs.withColumn("fingerprint", phrase_fingerprint(F.col("text").cast("string")))
