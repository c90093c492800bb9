"""Classes of near-duplicate texts by DartMinHash signatures.

A text is the weighted set of its runs of five words.  Each element owns a plane of weight by rank on
which darts fall at places fixed by its hash, one per unit of area on average.  Of a set,
the darts under the elements' weights and below a rank that leaves a few hundred are hashed to the
coordinates of the signature, and the earliest one per coordinate is kept.  Two
sets agree on a coordinate with the probability of their weighted Jaccard similarity,
and a signature costs the same for short and long texts.

Signatures are cut into bands.  Texts that share a band are compared with the most
central text of that band, exactly, by their sets; those that fail go on with the next centre.
Links of at least ``similarity`` are joined to classes.  Identical sets count once.

A text may be like only an outlying member of a band, and a band of unlike texts outlasts the centres.  So
wherever a band still holds several classes, its texts are compared across classes too.  Two similar sets must
share one of their rarest runs, and early enough for the rest to suffice; only such texts are paired, and never
two of the same class.

Null and empty texts are exact copies of each other; texts without words are equal only if
their characters are.  A text of fewer than five words is a single run.  Repeated rows belong to one class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.hashing import STEP, U, mix, runs, text_blocks, words
from ledgerloom.llm.storage import stored

WORDS, SIMILARITY = 5, 0.8
COORDINATES, BAND = 96, 4
#: With so many darts about one set in eight lacks a coordinate and is thrown again at twice the rank.
DARTS = COORDINATES * (np.log(COORDINATES) + 2)
BLOCK_BYTES = 1 << 18
ROUNDS = 4
#: Chances of at most 0, 1, 2, ... darts in a cell of unit area.
POISSON = np.cumsum(np.exp(-1) / np.cumprod(np.r_[1.0, np.arange(1, 16)]))


def fraction(x: np.ndarray) -> np.ndarray:
    return (x >> U(11)).astype(np.float64) * 2.0**-53


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word runs of each text: the text's number and the run's hash, ascending."""
    h, first = words(data, bounds)
    size = np.diff(first)
    doc = np.repeat(np.arange(len(size)), np.maximum(size - WORDS + 1, 0))
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(np.maximum(size - WORDS + 1, 0)) - np.maximum(size - WORDS + 1, 0), np.maximum(size - WORDS + 1, 0))
    run = runs(h, WORDS)[first[:-1][doc] + nth] if len(doc) else np.zeros(0, U)
    short = np.flatnonzero((size > 0) & (size < WORDS))
    if len(short):
        doc = np.r_[doc, short]
        run = np.r_[run, [runs(h[first[d]:first[d + 1]], size[d])[0] for d in short]]
    order = np.lexsort((run, doc))
    doc, run = doc[order], run[order]
    new = np.r_[True, (doc[1:] != doc[:-1]) | (run[1:] != run[:-1])][:len(doc)]
    return doc[new], run[new]


def throw(element: np.ndarray, weight: np.ndarray, upto: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Darts under each element's weight and below its rank ``upto``: element number, rank and dart."""
    strips = np.where(weight > 1, np.ceil(np.log2(np.maximum(weight, 1))), 0).astype(np.int64) + 1
    e = np.repeat(np.arange(len(element)), strips)
    strip = np.arange(len(e)) - np.repeat(np.cumsum(strips) - strips, strips)
    low, width = np.where(strip > 0, 2.0 ** (strip - 1), 0.0), np.where(strip > 0, 2.0 ** (strip - 1), 1.0)
    cells = np.ceil(upto[e] * width).astype(np.int64)
    s = np.repeat(np.arange(len(e)), cells)
    cell = np.arange(len(s)) - np.repeat(np.cumsum(cells) - cells, cells)
    seed = mix(element[e[s]] ^ mix(cell.astype(U) * U(64) + strip[s].astype(U)))
    many = np.searchsorted(POISSON, fraction(seed))
    c = np.repeat(np.arange(len(s)), many)
    nth = np.arange(len(c)) - np.repeat(np.cumsum(many) - many, many)
    dart = mix(seed[c] + (nth + 1).astype(U) * STEP)
    s = s[c]
    rank = (cell[c] + fraction(mix(dart ^ U(1)))) / width[s]
    under = (low[s] + width[s] * fraction(mix(dart ^ U(2))) < weight[e[s]]) & (rank < upto[e[s]])
    return e[s][under], rank[under], dart[under]


def signatures(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, docs: int) -> np.ndarray:
    """The earliest dart per coordinate of each of ``docs`` weighted sets; zeros for an empty set."""
    out = np.zeros((docs, COORDINATES), U)
    total = np.bincount(doc, weight, docs)
    factor, open_ = np.ones(docs), total > 0
    while open_.any():
        mine = open_[doc]
        d, w = doc[mine], weight[mine]
        e, rank, dart = throw(element[mine], w, (DARTS * factor / np.maximum(total, 1e-300))[d])
        slot = d[e] * COORDINATES + (dart % U(COORDINATES)).astype(np.int64)
        order = np.lexsort((rank, slot))
        slot, dart = slot[order], dart[order]
        first = np.r_[True, slot[1:] != slot[:-1]][:len(slot)]
        out.ravel()[slot[first]] = dart[first]
        open_ &= np.bincount(slot[first] // COORDINATES, minlength=docs) < COORDINATES
        factor[open_] *= 2
    return out


def sign(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row ``doc_id``, ``same`` (equal for equal sets) and the keys of its bands."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, bounds in text_blocks(batches, BLOCK_BYTES):
            doc, element = shingle_sets(data, bounds)
            sig = signatures(doc, element, np.ones(len(doc)), len(ids))
            keys = np.zeros((len(ids), COORDINATES // BAND), U)
            for k in range(BAND):
                keys = keys * STEP + sig[:, k::BAND]
            keys = mix(keys + np.arange(COORDINATES // BAND, dtype=U))
            same, size = np.zeros(len(ids), U), np.bincount(doc, minlength=len(ids))
            np.add.at(same, doc, mix(element))
            bands = [k if n else [] for k, n in zip(keys.view(np.int64), size)]
            for d in np.flatnonzero(size == 0):
                text = data[bounds[d]:bounds[d + 1]].astype(U)
                same[d] = mix((text + U(1)) * np.cumprod(np.full(len(text), STEP))).sum(dtype=U) ^ U(len(text))
            yield pa.RecordBatch.from_arrays([ids, pa.array(mix(same + size.astype(U)).view(np.int64)), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "same", "bands"])

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).cast("long"), text).mapInArrow(signed, "doc_id long, same long, bands array<long>")


def word_runs(docs: DataFrame) -> DataFrame:
    """The set of each text (``doc_id``, binary ``text``) as 32-bit hashes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, bounds in text_blocks(batches, BLOCK_BYTES):
            doc, element = shingle_sets(data, bounds)
            cuts = np.searchsorted(doc, np.arange(len(ids) + 1)).astype(np.int32)
            values = pa.array((element >> U(32)).astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(pa.array(cuts), values)], ["doc_id", "runs"])

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, runs array<int>")


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (``a``, ``b``) with whether their sets' Jaccard similarity reaches ``similarity``."""
    left, right = (sets.select(F.col("doc_id").alias(c), F.col("runs").alias(f"{c}_runs")) for c in "ab")
    both = pairs.join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("a_runs", "b_runs"))
    either = F.size("a_runs") + F.size("b_runs") - common
    return both.select("a", "b", (common >= similarity * either).alias("linked"))


def links(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Verified links between texts that share a band (``key``, ``doc_id``)."""
    found = None
    for turn in range(ROUNDS):
        size = members.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
        shared = members.join(size, "key")
        central = shared.groupBy("doc_id").agg(F.sum("n").alias("central"))
        ranked = shared.select("key", "doc_id").join(central, "doc_id")
        centre = ranked.groupBy("key").agg(F.max(F.struct("central", -F.col("doc_id"))).alias("best")).select("key", (-F.col("best.col2")).alias("a"))
        met = stored(ranked.select("key", F.col("doc_id").alias("b")).join(centre, "key").filter("a <> b"), "met")
        tested = stored(similar_pairs(met.select("a", "b").distinct(), sets, similarity), "tested")
        new = tested.filter("linked").select("a", "b")
        found = new if found is None else found.unionByName(new)
        members = stored(met.join(tested.filter("not linked"), ["a", "b"], "left_semi").select("key", F.col("b").alias("doc_id")), "members")
        if members.isEmpty():
            break
    return found


def links_across(members: DataFrame, sets: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """All links between different classes among the texts of bands that hold several classes."""
    placed = members.join(classes, "doc_id", "left").select("key", "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    several = F.min("class_id") < F.max("class_id")
    mixed = placed.groupBy("key").agg(several.alias("mixed")).filter("mixed")
    texts = placed.join(mixed, "key", "left_semi").select("doc_id", "class_id").distinct()
    elements = stored(texts.join(sets, "doc_id").select("doc_id", "class_id", F.size("runs").alias("n"), F.explode("runs").alias("run")), "elements")
    spread = elements.groupBy("run").agg(F.count("*").alias("texts"), several.alias("mixed"))
    rarest = Window.partitionBy("doc_id").orderBy("texts", "run")
    needed = F.col("n") - F.ceil(F.col("n") * similarity - 1e-9) + 1
    rare = stored(elements.join(spread, "run").withColumn("nth", F.row_number().over(rarest)).filter(F.col("mixed") & (F.col("nth") <= needed))
                  .select("run", "doc_id", "class_id", "n", "nth"), "rare")
    a, b = rare.alias("a"), rare.alias("b")
    alike = (F.col("a.run") == F.col("b.run")) & (F.col("a.class_id") < F.col("b.class_id")) \
        & (1 + F.least(F.col("a.n") - F.col("a.nth"), F.col("b.n") - F.col("b.nth")) >= (F.col("a.n") + F.col("b.n")) * (similarity / (1 + similarity)) - 1e-9)
    pairs = stored(a.join(b, alike).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct(), "pairs")
    return stored(similar_pairs(pairs, sets, similarity).filter("linked").select("a", "b"), "links")


def components(edges: DataFrame) -> DataFrame:
    """Every linked ``doc_id`` with the least one it is connected to, by alternating stars."""
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = stored(small.select("e.a", "e.b").filter("a <> b").distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 40)))).first()
        if state == before:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("class_id"))
        before = state


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Per row its ``doc_id`` and ``class_id``, the least id of all texts it is linked to, itself included."""
    signed = stored(sign(docs, id_col, text_col), "signed")
    distinct = signed.groupBy("same").agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("first"))
    keys = distinct.select(F.col("first").alias("doc_id"), F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    members = stored(keys.join(shared, "key"), "members")
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    asked = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).join(members.select("doc_id").distinct(), "doc_id")
    sets = stored(word_runs(asked).dropDuplicates(["doc_id"]), "sets")
    found = links(members, sets, similarity)
    classes = components(found)
    more = links_across(members, sets, classes, similarity)
    if not more.isEmpty():
        classes = components(found.unionByName(more))
    firsts = distinct.select("same", "first").join(classes.withColumnRenamed("doc_id", "first"), "first", "left")
    return signed.select("doc_id", "same").join(firsts.select("same", F.coalesce("class_id", "first").alias("class_id")), "same").select("doc_id", "class_id")
