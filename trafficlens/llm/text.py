"""What the corpus operators share: words and their hashes, bounded training samples, places in an order."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.workspace import cut_lineage

#: Odd multipliers that make the position of a word in a shingle count.
_MULTIPLIERS = [(0x9E3779B97F4A7C15 * (2 * k + 3) ** 5 | 1) % 2**64 for k in range(16)]


def remainder(key: Column, parts: int) -> Column:
    """``crc32`` of the key's decimal text, modulo ``parts``: a stable split of rows."""
    return F.crc32(key.cast("string").cast("binary")) % parts


def words(text: str) -> list[bytes]:
    """Runs of bytes other than blanks and the control characters 9 to 13."""
    return text.encode("utf-8", "replace").split()


#: Bytes of words as they are, A-Z in lower case, and a blank for all other ASCII characters.
_LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def letter_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case; none for a null text."""
    return (text or "").encode("utf-8", "replace").translate(_LETTERS).split()


#: Odd base of the words' hash polynomials.
_BASE = 0x9E3779B97F4A7C15
#: Bytes hashed in one step, which bounds the memory that a very long text takes.
_STEP = 1 << 17
_BLANK = re.compile(rb"[ \t-\r]")


def _steps(data: bytes) -> Iterator[np.ndarray]:
    """``data`` in pieces of about ``_STEP`` bytes that end between words."""
    start = 0
    while start < len(data):
        blank = _BLANK.search(data, start + _STEP)
        stop = blank.start() if blank else len(data)
        yield np.frombuffer(data, np.uint8, stop - start, start)
        start = stop


def hashed_words(data: bytes) -> np.ndarray:
    """64-bit hashes of the words in UTF-8 ``data``, as ``words`` finds them.

    A word's hash is a polynomial of its bytes, taken as a difference of running
    sums over all bytes and shifted back by the word's place.
    """
    found = [np.empty(0, np.uint64)]
    for part in _steps(data):
        edges = np.flatnonzero(np.diff((part == 32) | ((part >= 9) & (part <= 13)), prepend=True, append=True))
        starts, stops = edges[::2], edges[1::2]
        up, down = (np.full(len(part) + 1, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 2**64)))
        up[0] = down[0] = 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * np.cumprod(up, out=up)[:-1], out=sums[1:])
        found.append((sums[stops] - sums[starts]) * np.cumprod(down, out=down)[starts])
    return np.concatenate(found)


def text_hashes(text: str | None) -> np.ndarray:
    """``hashed_words`` of a text with A-Z (and no other letter) in lower case; none for a null one."""
    return hashed_words((text or "").encode("utf-8", "replace").lower())


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` words; the whole sequence is one window if it is shorter."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    n = len(hashes) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total += hashes[k : k + n] * np.uint64(_MULTIPLIERS[k])
    return mix(total)


def sample_per_class(rows: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class, chosen by a hash of ``key``.

    Only counts reach the driver, one per class, so ``label`` must have few
    values; a class with fewer rows is taken whole. Rows without a label are
    left out.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    unit = F.pmod(F.xxhash64(F.col(key), F.lit(per_class)), F.lit(1 << 20)) / float(1 << 20)
    keep = F.lit(False)
    for name, count in counts:
        share = 1.0 if count <= per_class else math.ceil(2**20 * per_class / count) / 2**20
        keep = keep | ((F.col(label) == F.lit(name)) & (unit < share))
    return rows.where(keep)


def sample_rows(rows: DataFrame, key: str, about: int) -> DataFrame:
    """About ``about`` rows, chosen by a hash of ``key``; all of them if there are no more."""
    count = rows.count()
    if count <= about:
        return rows
    unit = F.pmod(F.xxhash64(F.col(key), F.lit(about)), F.lit(1 << 20)) / float(1 << 20)
    return rows.where(unit < about / count)


def with_places(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``place``, their number from 1 in the given order, without gathering them in one task."""
    ordered = cut_lineage(rows.orderBy(*order)).withColumn("at", F.monotonically_increasing_id())
    part = F.shiftright("at", 33).alias("part")
    before, starts = 0, []
    for number, n in sorted(ordered.groupBy(part).count().collect()):
        starts.append((number, before))
        before += n
    parts = rows.sparkSession.createDataFrame(starts, "part long, before long")
    place = F.col("before") + F.col("at") % (1 << 33) + 1
    return ordered.withColumn("part", part).join(F.broadcast(parts), "part").select(*rows.columns, place.alias("place"))
