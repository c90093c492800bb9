"""Exact nearest binary codes by incremental multi-index hashing.

A code of 64 bits is cut into segments, and each block of codes has one lookup table
per segment.  A query looks up its own segment values, then all values one bit away,
two bits away, and so on, one segment after the other.  Each such step proves one more bit: after
n + 1 steps every code at most n bits away has been met.  The search of a query ends once its
k-th verified distance is within that bound.  Blocks are
searched independently, and the closest k of all blocks are the answer.

Equal distances are ordered by id.  Rows with a null or empty vector have no code: they are neither
found nor answered.  Of a table with fewer than k codes all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS, WIDTH = 4, 16
BLOCK_CODES = 1 << 20
QUERY_BLOCK = 1 << 14
TOGETHER = 64
#: Parts into which the codes are dealt.
CODE_PARTS = 64
SEGMENT_MASK = np.uint64((1 << WIDTH) - 1)
FOUND = "query_id long, neighbor_id long, distance int"


def sign_code(vector: str) -> Column:
    """64 signs as the bits of a long: those of the components, or of 64 fixed random projections of a longer vector.

    Null for a null or empty vector.
    """
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def projection(i: Column) -> Column:
        """Sum of all components, each with the sign that bit ``i`` of its position's hash gives it."""
        signed = F.transform(vector, lambda x, j: F.coalesce(F.when(F.getbit(F.xxhash64(j), i) == 1, x).otherwise(-x).cast("double"), F.lit(0.0)))
        return F.aggregate(signed, F.lit(0.0), lambda a, x: a + x)

    values = F.when(F.size(vector) > 64, F.transform(F.sequence(F.lit(0), F.lit(63)), projection)).otherwise(F.col(vector).cast("array<double>"))
    bits = F.transform(values, lambda x, i: F.when(x > 0, F.call_function("shiftleft", one, i)).otherwise(zero))
    return F.when(F.size(vector) > 0, F.aggregate(bits, zero, lambda a, b: a.bitwiseOR(b)))


@lru_cache(maxsize=None)
def flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    values = np.arange(1 << WIDTH, dtype=np.uint64)
    return values[np.bitwise_count(values) == radius]


def segment(codes: np.ndarray, j: int) -> np.ndarray:
    return (codes >> np.uint64(WIDTH * j)) & SEGMENT_MASK


class CodeBlock:
    """Codes with one table per segment: positions ordered by the segment's value."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray, k: int):
        order = np.lexsort((ids, codes))
        codes, ids = codes[order], ids[order]
        first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
        nth = np.arange(len(codes)) - np.repeat(first, np.diff(np.r_[first, len(codes)]))
        self.codes, self.ids = codes[nth < k], ids[nth < k]  # more copies of one code can't be in an answer
        self.order = [np.argsort(segment(self.codes, j), kind="stable") for j in range(SEGMENTS)]
        self.start = [np.searchsorted(segment(self.codes, j)[o], np.arange((1 << WIDTH) + 1)) for j, o in enumerate(self.order)]

    def probe(self, queries: np.ndarray, radius: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and code first met at this radius of segment ``j``."""
        values = (segment(queries, j)[:, None] ^ flips(radius)).astype(np.int64).ravel()
        at, many = self.start[j][values], self.start[j][values + 1] - self.start[j][values]
        q = np.repeat(np.repeat(np.arange(len(queries)), len(flips(radius))), many)
        c = self.order[j][np.arange(len(q)) + np.repeat(at - (np.cumsum(many) - many), many)]
        apart = queries[q] ^ self.codes[c]
        new = np.ones(len(q), bool)
        for i in range(SEGMENTS):
            if i != j:
                new &= np.bitwise_count(segment(apart, i)) >= radius + (i < j)
        return q[new], c[new]

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, code and distance of each query's nearest ``k`` codes."""
        k = min(k, len(self.codes))
        seen = np.zeros((len(queries), 65), np.int64)
        active, met = np.arange(len(queries)), []
        for step in range(SEGMENTS * (WIDTH + 1)):  # after a step, all codes at most ``step`` bits away have been met
            q, c = self.probe(queries[active], *divmod(step, SEGMENTS))
            q = active[q]
            d = np.bitwise_count(queries[q] ^ self.codes[c]).astype(np.int64)
            np.add.at(seen, (q, d), 1)
            met.append((q, c, d))
            active = active[seen[active, :step + 1].sum(axis=1) < k]
            if not len(active):
                break
        q, c, d = (np.concatenate(x) for x in zip(*met))
        order = np.lexsort((self.ids[c], d, q))
        q, c, d = q[order], c[order], d[order]
        first = np.searchsorted(q, np.arange(len(queries)))
        best = np.arange(len(q)) - first[q] < k
        return q[best], c[best], d[best]


def packed_codes(rows: DataFrame, size: int) -> DataFrame:
    """Blocks of up to ``size`` codes (``id``, ``code``) as binary columns."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= size:
                yield from packed(held)
                held = []
        if held:
            yield from packed(held)

    def packed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        for at in range(0, len(table), size):
            part = table.slice(at, size)
            yield pa.RecordBatch.from_arrays([pa.array([c.to_numpy().astype("<i8").tobytes()], pa.binary()) for c in part.columns], ["ids", "codes"])

    return rows.select("id", "code").mapInArrow(blocks, "ids binary, codes binary")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` codes nearest to each query; both tables have the columns ``id`` and ``code``.

    Every block of codes meets every block of queries; only each pair's k best matches leave a task.  Codes and queries
    are dealt to parts of their own, and each pair of parts is a task.
    """
    asked = packed_codes(queries.filter("code is not null"), QUERY_BLOCK).select(F.col("ids").alias("query_ids"), F.col("codes").alias("query_codes"))
    spread = min(64, 1 + queries.count() // QUERY_BLOCK)
    numbered = asked.withColumn("part", F.pmod(F.xxhash64("query_ids"), F.lit(spread))).withColumn("code_part", F.explode(F.sequence(F.lit(0), F.lit(CODE_PARTS - 1))))
    blocks = packed_codes(codes.filter("code is not null"), BLOCK_CODES)
    blocks = blocks.withColumn("code_part", F.pmod(F.xxhash64("ids"), F.lit(CODE_PARTS)).cast("int"))
    parts = blocks.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, block = None, None
        for batch in batches:
            for n in range(batch.num_rows):
                ids, held, query_ids, query_codes = (np.frombuffer(c[n].as_buffer(), t) for c, t in zip(batch.columns, ("<i8", "<u8", "<i8", "<u8")))
                if last is None or not np.array_equal(last, ids):
                    last, block = ids.copy(), CodeBlock(held, ids, k)
                for at in range(0, len(query_ids), TOGETHER):
                    q, c, d = block.nearest(query_codes[at:at + TOGETHER], k)
                    yield pa.RecordBatch.from_arrays([pa.array(query_ids[at + q]), pa.array(block.ids[c]), pa.array(d.astype(np.int32))], ["query_id", "neighbor_id", "distance"])

    found = parts.join(numbered, ["part", "code_part"]).select("ids", "codes", "query_ids", "query_codes").mapInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbor_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)
