"""Document quality from attention over passages (multiple-instance learning).

A text is cut into passages of about equal size.  Every passage is encoded from the shares of its hashed byte
pairs and a few counts; a gated attention layer, learned from document labels alone,
weighs the passages; and the weighted representation gives the document's score.  A bad
passage can thus decide the score of a document that is mostly fine.

Only the text enters the score.  The classifier is fitted on a bounded sample of labelled
documents (``sample``) with numpy; scoring covers every passage of every document.  Null and empty texts
have one empty passage.  Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerloom.llm.hashing import text_blocks

PASSAGE = 512
PAIRS = 256
BLOCK_BYTES = 1 << 18
HIDDEN, ATTENTION = 24, 12
#: Classes of bytes: 0 letters in lower case, 1 capitals, 2 digits, 3 white space, 4 other ASCII, 5 parts of other characters.
CLASS = np.full(256, 4, np.int64)
CLASS[97:123], CLASS[65:91], CLASS[48:58], CLASS[128:] = 0, 1, 2, 5
CLASS[[9, 10, 11, 12, 13, 32]] = 3
FEATURES = PAIRS + 36 + 1


def passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage, and each document's first passage (one bound more)."""
    size = np.diff(bounds)
    many = np.maximum(1, -(-size // PASSAGE))
    first = np.r_[0, np.cumsum(many)]
    doc = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(data)) - bounds[:-1][doc]
    passage = first[doc] + place * many[doc] // np.maximum(size[doc], 1)
    x = np.zeros((first[-1], FEATURES), np.float32)
    if len(data) > 1:
        inside = passage[1:] == passage[:-1]
        a, b, p = data[:-1][inside].astype(np.int64), data[1:][inside].astype(np.int64), passage[1:][inside]
        pair = (a * 31 + b * 17 + (a * b >> 3)) % PAIRS
        total = np.bincount(p, minlength=first[-1]).clip(1)[:, None]
        x[:, :PAIRS] = np.sqrt(np.bincount(p * PAIRS + pair, minlength=first[-1] * PAIRS).reshape(-1, PAIRS) / total)
        x[:, PAIRS:PAIRS + 36] = np.sqrt(np.bincount(p * 36 + CLASS[a] * 6 + CLASS[b], minlength=first[-1] * 36).reshape(-1, 36) / total)
    x[:, -1] = np.log1p(np.repeat(size / many, many)) / 7
    return x, first


class PassageAttention:
    """Encoder, gated attention and classifier with their gradients."""

    def __init__(self, seed: int = 7):
        r = np.random.default_rng(seed)
        shapes = {"E": (FEATURES, HIDDEN), "e": (HIDDEN,), "V": (HIDDEN, ATTENTION), "U": (HIDDEN, ATTENTION), "w": (ATTENTION,), "c": (HIDDEN,), "b": (1,)}
        self.p = {k: (r.normal(0, 1 / np.sqrt(s[0]), s) if k.isupper() or k in "wc" else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}

    def forward(self, x: np.ndarray, first: np.ndarray) -> tuple:
        p = self.p
        h = np.maximum(x @ p["E"] + p["e"], 0)
        t, g = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
        s = (t * g) @ p["w"]
        many = np.diff(first)
        a = np.exp(s - np.repeat(np.maximum.reduceat(s, first[:-1]), many))
        a /= np.repeat(np.add.reduceat(a, first[:-1]), many)
        z = np.add.reduceat(h * a[:, None], first[:-1])
        y = 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["b"], -30, 30)))
        return h, t, g, a, z, y

    def score(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.forward(x, first)[-1].astype(np.float64)

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        p, many = self.p, np.diff(first)
        h, t, g, a, z, y = self.forward(x, first)
        dy = (y - label) / len(label)
        dz = np.repeat(dy, many)[:, None] * p["c"]
        da = (dz * h).sum(1)
        ds = a * (da - np.repeat(np.add.reduceat(a * da, first[:-1]), many))
        dt, dg = ds[:, None] * p["w"] * g * (1 - t * t), ds[:, None] * p["w"] * t * g * (1 - g)
        dh = (dz * a[:, None] + dt @ p["V"].T + dg @ p["U"].T) * (h > 0)
        return {"E": x.T @ dh, "e": dh.sum(0), "V": h.T @ dt, "U": h.T @ dg, "w": (t * g).T @ ds, "c": z.T @ dy, "b": dy.sum(keepdims=True)}

    def fit(self, x: np.ndarray, first: np.ndarray, label: np.ndarray, epochs: int = 30, batch: int = 64, rate: float = 0.004) -> "PassageAttention":
        """Minimise the cross-entropy with Adam."""
        r = np.random.default_rng(11)
        m, v, step = {k: 0.0 for k in self.p}, {k: 0.0 for k in self.p}, 0
        for _ in range(epochs):
            order = r.permutation(len(label))
            for at in range(0, len(order), batch):
                docs = order[at:at + batch]
                many = np.diff(first)[docs]
                bounds = np.r_[0, np.cumsum(many)]
                rows = np.arange(bounds[-1]) + np.repeat(first[docs] - bounds[:-1], many)
                step += 1
                for k, d in self.gradients(x[rows], bounds, label[docs]).items():
                    d = d + 1e-5 * self.p[k]
                    m[k], v[k] = 0.9 * m[k] + 0.1 * d, 0.999 * v[k] + 0.001 * d * d
                    self.p[k] = (self.p[k] - rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        return self


def held_out(id_col: str) -> F.Column:
    """One document in five, by checksum of its id, is never learned from; nor is one without an id."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, sample: int = 4000, sample_bytes: int = 16 << 20, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality") -> PassageAttention | None:
    """Fit on at most ``sample`` labelled documents and ``sample_bytes`` of their text, none of them held out.

    The sample is drawn by a hash of the id.  Without any label there is no classifier.
    """
    labelled = labels.filter(~held_out(id_col) & F.col(label_col).isNotNull()).select(F.col(id_col), F.col(label_col).cast("int").alias("label"))
    chosen = F.broadcast(labelled.orderBy(F.xxhash64(id_col), "label").limit(sample))
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")).join(chosen, id_col).select("text", "label", F.xxhash64(id_col).alias("order"))
    texts, label, features, used = [], [], [], 0
    for r in rows.orderBy("order", "label").toLocalIterator():
        if label and used + len(r["text"]) > sample_bytes:
            continue
        texts.append(bytes(r["text"]))
        label.append(r["label"])
        used += len(texts[-1])
        if sum(map(len, texts)) > BLOCK_BYTES:  # only the features of the sample are held together
            features.append(text_passages(texts))
            texts = []
    if not label:
        return None
    if texts:
        features.append(text_passages(texts))
    x = np.concatenate([x for x, _ in features])
    many = np.concatenate([np.diff(first) for _, first in features])
    return PassageAttention().fit(x, np.r_[0, np.cumsum(many)], np.array(label, np.float32))


def text_passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return passages(np.frombuffer(b"".join(texts), np.uint8), np.r_[0, np.cumsum([len(t) for t in texts])])


def block_scores(model: PassageAttention | None, ids: pa.Array, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return model.score(*passages(data, bounds)) if model else np.full(len(ids), 0.5)


def score_documents(docs: DataFrame, model: PassageAttention | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id and ``score`` between 0 and 1; 0.5 without a classifier."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, bounds in text_blocks(batches, BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([ids, pa.array(block_scores(model, ids, data, bounds))], ["doc_id", "score"])

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).cast("long"), text).mapInArrow(scored, "doc_id long, score double")


def with_score(docs: DataFrame, model: PassageAttention | None, column: str = "score", text_col: str = "text") -> DataFrame:
    """``docs`` with the score of each row's text in a new column."""
    names = [*docs.columns, column]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([pa.array(np.arange(batch.num_rows)), batch.column(names.index(text_col))], ["row", "text"])
            scores = [block_scores(model, *block) for block in text_blocks([texts], BLOCK_BYTES)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores or [np.zeros(0)]))], names)

    return docs.mapInArrow(scored, StructType([*docs.schema.fields, StructField(column, DoubleType())]))
