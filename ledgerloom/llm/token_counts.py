"""Token counts by byte-pair merging, without producing token ids.

The vocabulary is read from a sentencepiece BPE model.  A text is cut where a
space follows another character, which no piece of such a vocabulary spans.  Each cut is merged
with a heap of adjacent pairs over a linked list of symbols: the pair of lowest
rank is popped and joined until none is left.  The count is the number of initial
symbols minus the merges; characters outside the vocabulary count as their bytes.

Null and empty texts have no tokens.  Texts of any length are counted whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
CUT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CACHED_CUTS = 600_000


def merged_length(cut: str, ranks: dict[str, float]) -> int:
    """Number of tokens that merging leaves of ``cut``."""
    symbols, n = list(cut), len(cut)
    size = [1 if s in ranks else len(s.encode("utf-8", "replace")) for s in symbols]
    total = sum(size)
    if n < 2:
        return total
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[p], i, p) for i in range(n - 1) if (p := cut[i:i + 2]) in ranks]
    heapify(heap)
    while heap:
        _, i, pair = heappop(heap)
        j = after[i]
        if not symbols[i] or j >= n or len(symbols[i]) + len(symbols[j]) != len(pair):
            continue  # one of the two was merged meanwhile
        total -= size[i] + size[j] - 1
        symbols[i], symbols[j], size[i] = pair, "", 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (p := pair + symbols[k]) in ranks:
                heappush(heap, (ranks[p], i, p))
        if (h := before[i]) >= 0 and (p := symbols[h] + pair) in ranks:
            heappush(heap, (ranks[p], h, p))
    return total


class CutLengths(dict):
    """Token counts of cuts seen before; forgotten together when there are too many."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, cut: str) -> int:
        n = merged_length(cut, self.ranks)
        if len(cut) < 64:
            if len(self) >= CACHED_CUTS:
                self.clear()
            self[cut] = n
        return n


@lru_cache(maxsize=2)
def cut_lengths(model_file: str) -> CutLengths:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return CutLengths({
        model.id_to_piece(i): -model.get_score(i) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    })


def text_tokens(text: str | None, lengths: CutLengths) -> int:
    if not text:
        return 0
    return sum(map(lengths.__getitem__, CUT.findall(SPACE + text.replace(" ", SPACE))))


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 4096) -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes``, ``n_tokens`` and whether they exceed ``limit``."""

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = cut_lengths(model_file)
        for texts in batches:
            yield pd.Series([text_tokens(t, lengths) for t in texts], dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
