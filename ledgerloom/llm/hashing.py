"""Vectorised hashes of the words and word runs of a block of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
STEP = U(0x9E3779B97F4A7C15)
#: Letters in lower case, digits and all bytes of non-ASCII characters belong to words.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


POWERS: dict[str, tuple] = {}
BYTE = mix(np.arange(1, 257, dtype=U) * STEP)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the polynomial's base and of its inverse modulo 2^64; those for longer texts are not kept."""
    held = POWERS.get("all")
    if held is None or len(held[0]) <= n:
        size = max(n + 1, 1 << 20)
        held = tuple(np.cumprod(np.r_[U(1), np.full(size, base, U)]) for base in (STEP, U(pow(int(STEP), -1, 1 << 64))))
        if n < 1 << 20:
            POWERS["all"] = held
    return held[0][:n], held[1][:n + 1]


def text_blocks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Blocks of whole texts of about ``limit`` bytes: ids, the texts' bytes end to end, and their bounds.

    The first two columns hold ids and texts; a null is an empty text.  A longer text forms a block alone.
    """
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        width = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
        bounds = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
            yield ids.slice(at, to - at), data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at]
            at = to


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case, in order, and each text's first word (one bound more)."""
    low = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IN_WORD[low]
    edge = inside[1:] != inside[:-1]
    edge[bounds] |= inside[bounds] & inside[bounds + 1]
    # where two texts touch inside words, one word ends and the next begins at the same byte
    touch = bounds[1:-1][inside[bounds[1:-1]] & inside[bounds[1:-1] + 1]]
    cuts = np.flatnonzero(edge)
    if len(touch):
        cuts = np.sort(np.concatenate([cuts, np.unique(touch)]))
    starts, ends = cuts[::2], cuts[1::2]
    power, inverse = powers(len(data))
    total = np.zeros(len(data) + 1, U)
    np.cumsum(BYTE[low] * power, out=total[1:])
    h = mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(U))
    return h, np.searchsorted(starts, bounds, "left")


def runs(h: np.ndarray, k: int) -> np.ndarray:
    """Hashes of each ``k`` consecutive values of ``h``."""
    n = len(h) - k + 1
    if n <= 0:
        return np.zeros(0, U)
    out = np.zeros(n, U)
    for i in range(k):
        out = out * STEP + h[i:i + n]
    return mix(out)
