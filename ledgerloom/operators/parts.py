"""Tables in parts, changed in one step.

Every row of a table belongs to a part: a month, a day, or one of a number of buckets of its key.  A commit
writes new folders for the parts it changes and then a small list of the folders that now make up the table.  Readers
follow the newest list, so all parts of a load become visible at once, a load that stops halfway changes nothing, and
the cost of a load follows the parts it touches, not the size of the table.  Earlier lists stay, and with them every
earlier state.

A commit has a label, such as a day or the number of a micro-batch.  A load whose label is known already does nothing, so
loads can be repeated.  A load that takes in several such labels at once names them all; only its own has a state.  A table
has one writer at a time.  Nothing is deleted: ``unused`` names the folders that
only states before the ``keep`` newest need, for whoever looks after the storage.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.operators.keys import latest_per_key
from ledgerloom.operators.warehouse import _fs as file_system

PART = "_part"
#: The part of rows that have no value to be dealt by.
NO_PART = "none"


def bucket(keys: Sequence[str], buckets: int) -> Column:
    """One of ``buckets`` parts by the hash of a key; about a gigabyte of rows in each is a good size."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


class PartTable:
    """The table below ``root`` whose rows are dealt to parts by the expression ``part``."""

    def __init__(self, spark: SparkSession, root: str, part: Column):
        self.spark, self.root = spark, root.rstrip("/")
        self.part = F.coalesce(part.cast("string"), F.lit(NO_PART))

    def commits(self) -> int:
        """The number of states; they are numbered from 0."""
        fs, _ = file_system(self.spark, self.root)
        there = lambda n: fs.exists(file_system(self.spark, f"{self.root}/commits/{n:012d}")[1])
        upto = 1
        while there(upto - 1):
            upto *= 2
        low = upto // 2  # so many states at least, fewer than ``upto``
        while low + 1 < upto:
            middle = (low + upto) // 2
            low, upto = (middle, upto) if there(middle - 1) else (low, middle)
        return low

    def commit_at(self, number: int) -> dict:
        fs, path = file_system(self.spark, f"{self.root}/commits/{number:012d}")
        stream = fs.open(path)
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def latest(self) -> dict | None:
        count = self.commits()
        return self.commit_at(count - 1) if count else None

    def read(self, parts: Iterable[str] | None = None, label: str | None = None) -> DataFrame | None:
        """The current rows, those of some ``parts`` only, or those as of the commit ``label``; None before the first commit."""
        state = self.latest()
        if label is not None and state and state["label"] != label:
            if label not in state["labels"]:
                raise KeyError(label)
            state = self.commit_at(state["labels"].index(label))
        if state is None:
            return None
        wanted = state["parts"] if parts is None else set(parts) & set(state["parts"])
        schema = StructType.fromJson(state["schema"])
        folders = [f"{self.root}/{state['parts'][p]}" for p in sorted(wanted)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def loaded(self) -> set[str]:
        """The labels of all loads, and those that loads took in besides."""
        state = self.latest() or {"labels": []}
        return {*state["labels"], *state.get("included", [])}

    def done(self, label: str) -> bool:
        return label in self.loaded()

    def write_parts(self, rows: DataFrame) -> dict[str, str]:
        """Write rows to new folders, not yet visible; the folder of each part."""
        load = f"rows/{uuid.uuid4().hex}"
        rows.withColumn(PART, self.part).hint("rebalance", PART).write.partitionBy(PART).parquet(f"{self.root}/{load}")
        return self.folders(load)

    def folders(self, load: str) -> dict[str, str]:
        """The folder of each part that a load has written below ``load``."""
        fs, folder = file_system(self.spark, f"{self.root}/{load}")
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return {unquote(n.split("=", 1)[1]): f"{load}/{n}" for n in names if n.startswith(f"{PART}=")}

    def commit(self, written: dict[str, str], replaced: Iterable[str], label: str, schema: StructType, after: dict | None = None,
               including: Iterable[str] = ()) -> dict:
        """Make ``written`` the content of the parts ``replaced``; those without rows are gone.  Returns the new state.

        ``after`` is the newest state, if the caller knows it.  ``including`` are further labels that are done with this state.
        """
        state = after or self.latest() or {"parts": {}, "labels": []}
        parts = {p: f for p, f in state["parts"].items() if p not in set(replaced)} | written
        entry = {"label": label, "labels": [*state["labels"], label], "included": [*state.get("included", []), *including],
                 "parts": parts, "schema": schema.jsonValue()}
        number = len(state["labels"])
        fs, draft = file_system(self.spark, f"{self.root}/commits/_{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(entry).encode()))
        stream.close()
        _, path = file_system(self.spark, f"{self.root}/commits/{number:012d}")
        if fs.exists(path) or not fs.rename(draft, path):
            raise RuntimeError(f"another load has changed {self.root}")
        return entry

    def replace(self, rows: DataFrame, parts: Iterable[str], label: str) -> None:
        """Make ``rows`` the whole content of ``parts``, all at once."""
        if not self.done(label):
            self.commit(self.write_parts(rows), parts, label, rows.schema)

    def parts_of(self, rows: DataFrame) -> set[str]:
        return {r[0] for r in rows.select(self.part).distinct().collect()}

    def merge_newer(self, incoming: DataFrame, keys: list[str], version: str, label: str, moves: bool = False) -> None:
        """Keep one row per key, its greatest ``version``; only parts with a changed row are read whole and written.

        ``moves`` says that a row's part may differ from that of its key's earlier version.
        """
        if self.done(label):
            return
        incoming = latest_per_key(incoming, keys, [version])
        current = self.read(None if moves else self.parts_of(incoming))
        if current is None:
            self.commit(self.write_parts(incoming), [], label, incoming.schema)
            return
        held = current.select(*keys, F.col(version).alias("_held"), self.part.alias("_from"))
        changed = incoming.join(held, keys, "left").where(F.col("_held").isNull() | (F.col(version) > F.col("_held"))).cache()
        touched = {p for r in changed.select("_from", self.part).distinct().collect() for p in r if p is not None}
        if touched:
            new = changed.select(*incoming.columns)
            kept = self.read(touched).join(new.select(*keys), keys, "left_anti")
            self.commit(self.write_parts(kept.unionByName(new)), touched, label, incoming.schema)
        else:
            self.commit({}, [], label, incoming.schema)
        changed.unpersist()

    def unused(self, keep: int = 1) -> list[str]:
        """Folders that none of the ``keep`` newest states needs."""
        states = [set(self.commit_at(n)["parts"].values()) for n in range(self.commits())]
        return sorted(f"{self.root}/{f}" for f in set().union(*states) - set().union(*states[len(states) - keep:]))
