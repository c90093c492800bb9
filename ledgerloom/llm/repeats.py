"""Removal of long byte strings that occur earlier in the corpus, by bucket-pointer refinement.

Every place of a text has a bucket: at first that of its first byte, then by doubling that of
its 2-, 4-, ... 64-byte prefix, named from the bucket at the place and the bucket at a later
offset.  Each round reuses the names that the last one updated, and a 100-byte string is named
from three of them.  As names don't depend on other texts, they are found where a text is read.

Only places that can share a string are brought together.  The 32-byte prefix of least name
inside each 100-byte string is its initial bucket; consecutive strings that meet it at the same
place form a run, whose strings all differ.  Buckets are sorted by run: equal runs are repeats of the earliest one, and buckets with a
single run are finished.  Buckets that still hold different runs are refined by the names of
their single 100-byte strings.  Equal runs are merged before anything is shuffled, so a passage
in every document costs one entry per block of documents.

A byte is removed if a 100-byte string that covers it also starts earlier: in a document of
smaller id, or in the same one further ahead.  Matches never span documents.  Null and empty
texts are returned with nothing removed.  Ids name documents: rows that share an id must share
the text, count as one document and get the same result.  Rows without an id are documents of their own and come
after all others, in the order of their files.  Names have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.hashing import BYTE, STEP, U, mix, text_blocks
from ledgerloom.llm.storage import numbered, stored

LENGTH, PREFIX = 100, 32
#: Rows without an id are numbered from here.
NO_ID = 1 << 62
BLOCK_BYTES, PART_BYTES = 1 << 20, 8 << 20
ENTRY = np.dtype([("bucket", "<u8"), ("run", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("n", "<u4")])
SPAN = np.dtype([("doc", "<i8"), ("start", "<u4"), ("n", "<u4")])
OPEN = np.dtype([("bucket", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("n", "<u4")])
PACKED = "part int, removed binary, undecided binary"
NAMED = "part int, runs binary, names binary"
RESULT = "doc_id long, n_bytes long, spans array<struct<start:long,length:long>>, kept binary"


def refine(names: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Name the buckets that result from sorting buckets by the bucket at a later offset."""
    names = names[:len(later)] * STEP + (later ^ (later >> U(31)))
    return names ^ (names >> U(29))


def string_names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per place the name of its 100-byte string, the least name of a 32-byte prefix inside it, and whether that begins here."""
    n = len(data) - LENGTH + 1
    names = BYTE[data]
    by_size = {}
    for size in (1, 2, 4, 8, 16, 32):
        if size in (4, 32):
            by_size[size] = names
        names = refine(names, names[size:])
    whole = mix(refine(refine(names[:n], by_size[32][64:64 + n]), by_size[4][96:96 + n]))
    prefixes = least = mix(by_size[32])
    for size in (1, 2, 4, 8, 16, 32):
        least = np.minimum(least[:-size], least[size:])
    least = np.minimum(least[:n], least[LENGTH - PREFIX + 1 - 64:][:n])
    return whole, least, prefixes[:n] == least


def runs_of(ids: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Entries of all runs of a block: strings in a row, in one document, with one initial bucket."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, ENTRY)
    whole, least, begins = string_names(data)
    doc = np.repeat(np.arange(len(ids)), np.diff(bounds))[:n]
    new = np.r_[True, (least[1:] != least[:-1]) | (doc[1:] != doc[:-1]) | begins[:-1]]
    first = np.flatnonzero(new)
    size = np.diff(np.r_[first, n])
    size = np.minimum(size, bounds[1:][doc[first]] - LENGTH + 1 - first)
    first, size = first[size > 0], size[size > 0]
    out = np.zeros(len(first), ENTRY)
    out["bucket"], out["doc"] = least[first], ids[doc[first]]
    out["run"] = mix(refine(whole[first], whole[first + size - 1]) + size.astype(U))
    out["start"], out["n"] = first - bounds[doc[first]], size
    return out


def settle(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split entries into the earliest of each run and later repeats."""
    entries = entries[np.lexsort((entries["start"], entries["doc"], entries["run"], entries["bucket"]))]
    same = np.r_[False, (entries["run"][1:] == entries["run"][:-1]) & (entries["bucket"][1:] == entries["bucket"][:-1])][:len(entries)]
    group = np.cumsum(~same) - 1
    first = entries[~same]
    itself = (entries["doc"] == first["doc"][group]) & (entries["start"] == first["start"][group])
    return first, entries[~itself]


def spans_of(entries: np.ndarray) -> np.ndarray:
    out = np.zeros(len(entries), SPAN)
    out["doc"], out["start"], out["n"] = entries["doc"], entries["start"], entries["n"] + (LENGTH - 1)
    return out


def dealt(values: np.ndarray, parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(parts, kind="stable")
    values, parts = values[order], parts[order]
    cuts = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]][:len(parts)])
    for a, b in zip(cuts, np.r_[cuts[1:], len(parts)]):
        yield int(parts[a]), values[a:b]


def rows(schema: str, *columns: list) -> dict:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return {f.split()[0]: pa.array(c, types[f.split()[1]]) for f, c in zip(schema.split(", "), columns)}


def joined(column: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(v for v in column.to_pylist() if v), kind)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its bytes, the removed ``spans`` and the ``kept`` bytes."""
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    total, nameless = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if(F.col("doc_id").isNull())).first()
    if nameless:
        docs = numbered(docs, "row").select(F.coalesce("doc_id", F.col("row") + NO_ID).alias("doc_id"), "text")
    parts = max(61, total // PART_BYTES) | 1

    def initial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, bounds in text_blocks(batches, BLOCK_BYTES):
            first, later = settle(runs_of(ids.to_numpy(zero_copy_only=False), data, bounds))
            out = [(p, None, e.tobytes()) for p, e in dealt(first, first["bucket"] % U(parts))]
            out.append((int(ids[0].as_py()) % parts, spans_of(later).tobytes(), None))
            yield pa.RecordBatch.from_pydict(rows(PACKED, *zip(*out)))

    def by_run(table: pa.Table) -> pa.Table:
        first, later = settle(joined(table["undecided"], ENTRY))
        removed = np.concatenate([joined(table["removed"], SPAN), spans_of(later)])
        bucket = first["bucket"]
        same = np.r_[False, bucket[1:] == bucket[:-1], False]
        left = first[same[1:] | same[:-1]] if len(first) else first
        undecided = np.zeros(len(left), OPEN)
        for name in OPEN.names:
            undecided[name] = left[name]
        out = [(p, s.tobytes(), None) for p, s in dealt(removed, removed["doc"] % parts)]
        out += [(p, None, s.tobytes()) for p, s in dealt(undecided, undecided["doc"] % parts)]
        return pa.table(rows(PACKED, *(zip(*out) if out else ([], [], []))))

    def name_strings(texts: pa.Table, found: pa.Table) -> pa.Table:
        asked = np.sort(joined(found["undecided"], OPEN), order=["doc", "start"])
        out = []
        mine = texts.filter(pa.compute.is_in(texts["doc_id"], pa.array(np.unique(asked["doc"])))).select(["doc_id", "text"])
        for ids, data, bounds in text_blocks(mine.to_batches(), BLOCK_BYTES):
            names, _, _ = string_names(data)
            begin = dict(zip(ids.to_pylist(), bounds.tolist()))
            here = asked[np.isin(asked["doc"], ids.to_numpy(zero_copy_only=False))]
            at = np.array([begin[d] for d in here["doc"].tolist()], np.int64) + here["start"]
            for p, k in dealt(np.arange(len(here)), here["bucket"] % U(parts)):
                n = here["n"][k].astype(np.int64)
                place = np.repeat(at[k] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                out.append((p, here[k].tobytes(), names[place].tobytes()))
        return pa.table(rows(NAMED, *(zip(*out) if out else ([], [], []))))

    def by_string(table: pa.Table) -> pa.Table:
        runs, names = joined(table["runs"], OPEN), joined(table["names"], np.dtype("<u8"))
        n = runs["n"].astype(np.int64)
        strings = np.zeros(len(names), ENTRY)
        strings["run"], strings["doc"], strings["n"] = names, np.repeat(runs["doc"], n), 1
        strings["start"] = np.repeat(runs["start"] - (np.cumsum(n) - n), n) + np.arange(len(names))
        _, later = settle(strings)
        later = later[np.lexsort((later["start"], later["doc"]))]
        if len(later):  # strings in a row make one span
            new = np.flatnonzero(np.r_[True, (later["doc"][1:] != later["doc"][:-1]) | (later["start"][1:] > later["start"][:-1] + 1)])
            last = later["start"][np.r_[new[1:], len(later)] - 1]
            later = later[new]
            later["n"] = last - later["start"] + 1
        removed = spans_of(later)
        out = [(p, s.tobytes(), None) for p, s in dealt(removed, removed["doc"] % parts)]
        return pa.table(rows(PACKED, *(zip(*out) if out else ([], [], []))))

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        spans = np.sort(joined(found["removed"], SPAN), order=["doc", "start"])
        ids, sizes, gone, kept = [], [], [], []
        for doc, value in zip(texts["doc_id"].to_pylist(), texts["text"]):
            text = value.as_buffer()
            own = spans[np.searchsorted(spans["doc"], doc):np.searchsorted(spans["doc"], doc, "right")]
            pieces, out, at = [], [], 0
            if len(own):
                ends = np.maximum.accumulate(own["start"].astype(np.int64) + own["n"])
                new = np.flatnonzero(np.r_[True, own["start"][1:] > ends[:-1]])
                for a, b in zip(own["start"][new].tolist(), ends[np.r_[new[1:], len(own)] - 1].tolist()):
                    out.append({"start": a, "length": b - a})
                    pieces.append(text[at:a])
                    at = b
            ids.append(doc)
            sizes.append(len(text))
            gone.append(out)
            kept.append(b"".join([*pieces, text[at:]]))
        span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_bytes": pa.array(sizes, pa.int64()), "spans": pa.array(gone, span), "kept": pa.array(kept, pa.binary())})

    runs = stored(docs.mapInArrow(initial, PACKED).groupBy("part").applyInArrow(by_run, PACKED), "runs")
    texts = docs.withColumn("part", F.pmod("doc_id", F.lit(parts)).cast("int")).groupBy("part")
    strings = texts.cogroup(runs.filter("undecided is not null").groupBy("part")).applyInArrow(name_strings, NAMED)
    later = strings.groupBy("part").applyInArrow(by_string, PACKED)
    removed = runs.filter("removed is not null").unionByName(later)
    cleaned = texts.cogroup(removed.groupBy("part")).applyInArrow(cut, RESULT)
    return cleaned.withColumn("doc_id", F.when(F.col("doc_id") < NO_ID, F.col("doc_id")))
