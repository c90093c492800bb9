"""Packing token sequences of several window sizes.

Documents are tokenised and end with a closing id.  Whole windows of the longest
size are cut off first; what is left of a document is routed to the shortest
window size that holds it.  The sizes are packed from long to short: a window
takes one document of its own size, then its gap is filled with the longest
documents of the shorter sizes that fit, and a last gap by cutting one.  Sequences
therefore are exactly full, save the last one of each block of documents.  They are dealt to
step groups of equal token counts.

Every block of documents is packed where it is read, so tokens are never shuffled.
Null and empty texts consist of the closing id alone.
"""

from __future__ import annotations

import base64
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOWS = (2048, 1024, 512, 256)
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
BLOCK_TOKENS = 3_000_000
STEP_WINDOWS = 16
SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "window long, step_group long")


@lru_cache(maxsize=2)
def encoding(ranks_file: str):
    """The tokenizer of a vocabulary given as ranks."""
    import tiktoken

    lines = Path(ranks_file).read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode(text: str | None, tokenizer) -> bytes:
    """Ids as little-endian 32-bit integers."""
    return tokenizer.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes() if text else b""


def pack_block(lengths: list[int], windows: tuple[int, ...] = WINDOWS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Windows of ``(size, [(document, start, length), ...])`` that hold every token once.

    Only the last window may have a gap.  Documents are cut where a window needs it.
    """
    longest = windows[0]
    packed, left = [], []  # left: (length, document, start), ascending
    for d, n in enumerate(lengths):
        full = n // longest
        packed += [(longest, [(d, k * longest, longest)]) for k in range(full)]
        if n > full * longest:
            left.append((n - full * longest, d, full * longest))
    left.sort()
    for size, shorter in zip(windows, (*windows[1:], 0)):
        while left and left[-1][0] > shorter:
            if size < longest and sum(n for n, _, _ in left[-size - 1:]) < size:
                break
            n, d, start = left.pop()
            pieces, gap = [(d, start, n)], size - n
            while gap and left:
                at = bisect_right(left, (gap, len(lengths), 0))
                if at:
                    n, d, start = left.pop(at - 1)
                else:  # nothing fits whole: cut the shortest document
                    n, d, start = left.pop(0)
                    insort(left, (n - gap, d, start + gap))
                    n = gap
                pieces.append((d, start, n))
                gap -= n
            packed.append((size if not gap else longest, pieces))
        if left and left[-1][0] > shorter:
            break  # too little is left to fill a short window: the rest shares a long one
    room = 0
    for n, d, start in reversed(left):
        while n:
            if not room:
                packed.append((longest, []))
                room = longest
            k = min(n, room)
            packed[-1][1].append((d, start, k))
            n, start, room = n - k, start + k, room - k
    return packed


def pack(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
         windows: tuple[int, ...] = WINDOWS, closing_id: int = 1) -> DataFrame:
    """Pieces of ``docs`` with their ``ids`` (little-endian 32-bit) and their place in a sequence.

    ``start`` and ``doc_tokens`` count a document's ids, ``offset`` those before the piece in
    ``sequence_id``; ``window`` is the sequence's size and ``step_group`` the training step that
    takes it.  Windows must be powers of two in descending order.
    """
    closing = closing_id.to_bytes(4, "little")

    def packed_rows(names: list, tokens: list[bytes], first: int) -> tuple[list[pa.RecordBatch], int]:
        sequences = sorted(pack_block([len(t) // 4 for t in tokens], windows), key=lambda w: -w[0])
        rows, out, filled = [], [], 0
        for k, (size, pieces) in enumerate(sequences):
            offset = 0
            for d, start, n in pieces:
                rows.append((names[d], start, n, tokens[d][4 * start:4 * (start + n)], len(tokens[d]) // 4,
                             first + k, offset, size, first + filled // (STEP_WINDOWS * windows[0])))
                offset += n
            filled += size  # sizes fall and are powers of two, so groups end between two windows
            if len(rows) >= 4000 or k == len(sequences) - 1:
                out.append(pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], NAMES))
                rows = []
        return out, first + len(sequences)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(ranks_file)
        first = TaskContext.get().partitionId() << 33
        names, tokens, held = [], [], 0
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                tokens.append(encode(text.as_py(), tokenizer) + closing)
                held += len(tokens[-1]) // 4
                if held >= BLOCK_TOKENS:
                    out, first = packed_rows(names, tokens, first)
                    yield from out
                    names, tokens, held = [], [], 0
        if names:
            yield from packed_rows(names, tokens, first)[0]

    NAMES = [c.split()[0] for c in SCHEMA.split(", ")]
    TYPES = [pa.binary() if c.endswith("binary") else pa.int64() for c in SCHEMA.split(", ")]
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(packed, SCHEMA)
