"""Benchmark passages in training texts, found through a positional inverted index.

The index consists of segments.  A segment covers a block of documents and holds
one posting per token: its term and its position, sorted by term and then position.
Segments are built where the documents are read and can be written as a table once
and searched many times; no posting is ever shuffled.

A phrase is looked up from its rarest term: that term's positions, less its offset
in the phrase, are the candidate starts.  They are intersected with the offset-adjusted
positions of the next rarer term, and so on.  With ``slop`` a term may stand
so many words away from its place (proximity match).

The phrases' windows are cut by Spark and stored in parts of bounded size.  Each part is sent to all segments in turn, so
that neither the driver nor a task holds more than one, whatever the number of phrases.

Null and empty texts have no words and match nothing.  Repeated phrases are reported under each of their
items.  Every row has a result of its own, also rows without an id or with that of another.  Words are compared by
64-bit hashes of their lower-case form.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.hashing import text_blocks, words
from ledgerloom.llm.storage import stored

BLOCK_BYTES = 1 << 20
#: Words between the last of a document and the first of the next, so that no match spans both.
APART = 1 << 10
SEGMENT = "first_words binary, terms binary, first_postings binary, positions binary"
PASS_WINDOWS = 200_000
HITS = "segment long, place long, doc_id long, n_words long, n_hit long, items array<long>, spans array<struct<start:long,length:long>>"


def index_segments(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Positional postings of all words of ``docs``, one row per segment."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, bounds in text_blocks(batches, BLOCK_BYTES):
            h, first = words(data, bounds)
            place = np.arange(len(h)) + APART * np.repeat(np.arange(len(ids)), np.diff(first))
            order = np.argsort(h, kind="stable")  # positions of a term stay ascending
            h = h[order]
            new = np.flatnonzero(np.r_[True, h[1:] != h[:-1]][:len(h)])
            columns = (first.astype("<i8"), h[new], np.r_[new, len(h)].astype("<i8"), place[order].astype("<i8" if len(h) + APART * len(ids) >> 32 else "<u4"))
            own = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
            yield pa.RecordBatch.from_arrays([own, *[pa.array([c.tobytes()], pa.binary()) for c in columns]], ["doc_ids", *[c.split()[0] for c in SEGMENT.split(", ")]])

    text = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    indexed = docs.select(F.col(id_col).cast("long"), text).mapInArrow(segments, f"doc_ids array<long>, {SEGMENT}")
    return indexed.withColumn("segment", F.monotonically_increasing_id())


def phrase_windows(items: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """Each run of ``size`` words of the items (``item``, ``words``); an item of fewer words is one window."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, bounds in text_blocks(batches, BLOCK_BYTES):
            h, first = words(data, bounds)
            for k, (a, b) in enumerate(zip(first[:-1], first[1:])):
                grams = [h[at:min(at + size, b)].tobytes() for at in range(a, max(a + 1, b - size + 1))] if b > a else []
                owner = pa.array(np.full(len(grams), k))
                yield pa.RecordBatch.from_arrays([ids.take(owner), pa.array(grams, pa.binary())], ["item", "words"])

    text = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    return items.select(F.col(id_col).cast("long"), text).mapInArrow(windows, "item long, words binary")


def search_segment(row: dict, windows: dict[int, tuple[np.ndarray, np.ndarray]], slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Word counts of a segment's documents, and per match: document, first word, length and the window's owner."""
    first, terms, at, place = (np.frombuffer(row[c.split()[0]], t) for c, t in zip(SEGMENT.split(", "), ("<i8", "<u8", "<i8", "<u4")))
    if len(place) != at[-1]:  # very long segments have 64-bit positions
        place = np.frombuffer(row["positions"], "<i8")
    place = place.astype(np.int64)
    count = np.diff(at)
    begins = first[:-1] + APART * np.arange(len(first) - 1)
    key = (np.repeat(np.arange(len(terms)), count) << 40) | place  # ascending
    found = []
    for size, (owner, grams) in windows.items():
        if not len(terms):
            break
        t = np.minimum(np.searchsorted(terms, grams), len(terms) - 1)
        whole = (terms[t] == grams).all(axis=1)
        t, who = t[whole], owner[whole]
        rarity = np.argsort(count[t], axis=1, kind="stable")
        rare = np.take_along_axis(t, rarity[:, :1], 1)[:, 0]
        many = count[rare]
        w = np.repeat(np.arange(len(t)), many)
        nth = np.arange(len(w)) - np.repeat(np.cumsum(many) - many, many)
        start = place[at[rare][w] + nth] - rarity[w, 0]
        for k in range(1, size):
            offset = rarity[w, k]
            want = (t[w, offset] << 40) | np.maximum(start + offset - slop, 0)
            near = np.searchsorted(key, want)
            ok = (near < len(key)) & (key[np.minimum(near, len(key) - 1)] - want <= 2 * slop)
            w, start = w[ok], start[ok]
        inside = start >= 0
        found.append((who[w[inside]], start[inside], np.full(inside.sum(), size)))
    who, start, size = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    doc = np.searchsorted(begins, start, "right") - 1
    while len(doc) and (late := start >= begins[doc] + np.diff(first)[doc]).any():  # documents without words share a start
        doc = doc - late
    return np.diff(first), np.stack([doc, start - begins[doc], size, who]) if len(doc) else np.zeros((4, 0), np.int64)


def find_phrases(segments: DataFrame, items: DataFrame, size: int = 10, slop: int = 0, id_col: str = "item_id",
                 text_col: str = "text", part_windows: int = PASS_WINDOWS) -> DataFrame:
    """Per indexed document: its words, those inside an occurrence of a window of ``items``, the items and the spans found.

    ``segments`` is the stored index.  Windows are sent to it in parts of about ``part_windows``.
    """
    windows = stored(phrase_windows(items, size, id_col, text_col), "windows")
    parts = max(1, -(-windows.count() // part_windows))
    windows = windows.withColumn("part", F.pmod(F.xxhash64("item", "words"), F.lit(parts)))
    if parts == 1:
        return search_part(segments, windows, slop).drop("segment", "place")
    together = None
    for part in range(parts):
        found = stored(search_part(segments, windows.filter(F.col("part") == part), slop), "hits")
        together = found if together is None else together.unionByName(found)
    return together.groupBy("segment", "place").agg(
        F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.flatten(F.collect_list("spans")).alias("spans"),
    ).select("doc_id", "n_words", covered("spans").alias("n_hit"), "items", "spans")


def covered(spans: str) -> F.Column:
    """Words inside at least one of the spans."""
    zero = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.array_sort(spans), zero, lambda a, s: F.struct(
        F.greatest(a.upto, s.start + s.length).alias("upto"),
        (a.n + F.greatest(F.lit(0), s.start + s.length - F.greatest(a.upto, s.start))).alias("n")), lambda a: a.n)


def search_part(segments: DataFrame, part: DataFrame, slop: int) -> DataFrame:
    """What the windows of one part match in every segment."""
    held = part.select("item", "words").toArrow()
    items = sorted(set(held["item"].to_pylist()), key=lambda i: (i is None, i))
    number = {item: k for k, item in enumerate(items)}
    grams = {}
    for item, gram in zip(held["item"].to_pylist(), held["words"].to_pylist()):
        grams.setdefault(len(gram) // 8, []).append((number[item], np.frombuffer(gram, np.uint64)))
    windows = {n: (np.array([i for i, _ in same], np.int64), np.stack([g for _, g in same])) for n, same in grams.items()}
    names = [c.split()[0] for c in HITS.split(", ")]
    span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, segment = batch.column("doc_ids"), batch.column("segment")
            for k in range(batch.num_rows):
                row = {c.split()[0]: batch.column(c.split()[0])[k].as_buffer() for c in SEGMENT.split(", ")}
                n_words, hits = search_segment(row, windows, slop)
                n = len(n_words)
                n_hit, found, spans = np.zeros(n, np.int64), [[] for _ in range(n)], [[] for _ in range(n)]
                hits = hits[:, np.lexsort((hits[1], hits[0]))]
                for d, start, length, item in hits.T.tolist():
                    upto = spans[d][-1]["start"] + spans[d][-1]["length"] if spans[d] else 0
                    if spans[d] and start <= upto:
                        spans[d][-1]["length"] = max(upto, start + length) - spans[d][-1]["start"]
                    else:
                        spans[d].append({"start": start, "length": length})
                    found[d].append(item)
                for d in np.unique(hits[0]):
                    n_hit[d], found[d] = sum(s["length"] for s in spans[d]), [items[i] for i in sorted(set(found[d]))]
                yield pa.RecordBatch.from_arrays([
                    segment.take(pa.array(np.full(n, k))), pa.array(np.arange(n)), ids[k].values, pa.array(n_words), pa.array(n_hit),
                    pa.array(found, pa.list_(pa.int64())), pa.array(spans, span)], names)

    return segments.mapInArrow(search, HITS)
