"""Prefix trie of conversations: which openings are shared, by how many, and what sharing them saves.

A node stands for the first turns of one or more conversations, its members.  The nodes are known by 128-bit hashes of
these turns and come from one aggregation of all turns.

Totals over subtrees are rolled up by centroid decomposition, so that neither a long conversation nor an
opening shared by many makes the work deep or gathers it in one task.  A component is split at its centroid, the deepest
node whose subtree holds more than half of the component's turns.  What lies in that subtree is summed up and added
to the nodes on the path from the centroid to the component's top; each part then goes on by itself and has
at most half the turns.  Turns below a node are known without a roll-up: every conversation knows how many turns follow.
The root is the first centroid.  Components of more than ``task_turns`` turns are split by Spark, all at a time, and smaller
ones within tasks, several in each.

Turns follow their number, those without one first; turns of the same number follow a hash of their content.  Null roles and texts
are empty.  Turns without a conversation id are left out.  Repeated rows are repeated turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored

TASK_TURNS = 1 << 14
KEY = "struct<a:bigint,b:bigint>"
#: No turns have been combined into the root's key.
ROOT = "named_struct('a', 0L, 'b', 0L)"
#: Values that are rolled up; ``own_`` is a node's own value.
TOTALS = ("leaves", "saved")


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Per turn ``conv_id``, ``depth`` (from 1), ``node`` and ``parent``, ``chars`` of its text and ``following`` turns, itself included.

    A very long conversation is spread over several sorted parts; positions and hashes are carried from part to part.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.length(text).cast("long").alias("chars"))
    rows = stored(rows.repartitionByRange("conv_id", "turn", "a").withColumn("part", F.spark_partition_id()), "turns")
    here = Window.partitionBy("conv_id", "part").orderBy("turn", "a", "b")
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("conv_id", "part").count().select(
        "conv_id", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"), F.sum("count").over(whole).alias("length"))
    placed = rows.withColumn("nth", F.row_number().over(here)).join(sizes, ["conv_id", "part"]).withColumn("depth", F.col("before") + F.col("nth"))
    placed = stored(placed.select("conv_id", "part", "depth", "chars", (F.col("length") - F.col("depth") + 1).alias("following"),
                                  *[F.xxhash64("depth", c).alias(c) for c in "ab"]), "placed")
    carried = placed.groupBy("conv_id", "part").agg(*[F.bit_xor(c).alias(c) for c in "ab"]).select(
        "conv_id", "part", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"])
    upto = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    hashed = placed.withColumns({f"{c}_upto": F.bit_xor(c).over(upto) for c in "ab"}).join(carried, ["conv_id", "part"])
    node = {c: F.col(f"{c}_upto").bitwiseXOR(F.col(f"{c}_before")) for c in "ab"}
    return stored(hashed.select(
        "conv_id", "depth", F.struct(*[node[c].alias(c) for c in "ab"]).alias("node"),
        F.struct(*[node[c].bitwiseXOR(F.col(c)).alias(c) for c in "ab"]).alias("parent"), "chars", "following"), "paths")


def split_component(parent: list[int], turns: list[int], own: list[tuple]) -> list[list[int]]:
    """Subtree totals of ``own`` for trees given by parents (-1: none) and the turns in each subtree, by centroid decomposition."""
    children: list[list[int]] = [[] for _ in parent]
    for node, above in enumerate(parent):
        if above >= 0:
            children[above].append(node)
    total = [[0] * len(own[0]) for _ in parent]
    tops = [node for node, above in enumerate(parent) if above < 0]
    while tops:
        top = tops.pop()
        path, centroid, half = [], top, turns[top] / 2
        while (heavy := next((c for c in children[centroid] if turns[c] > half), None)) is not None:
            path.append(centroid)
            centroid = heavy
        part = [centroid]
        for node in part:
            part += children[node]
        inside = [sum(values) for values in zip(*(own[node] for node in part))]
        for node in [*path, centroid]:
            total[node] = [t + i for t, i in zip(total[node], inside)]
        tops += children[centroid]
        if path:
            children[path[-1]].remove(centroid)
            for node in path:
                turns[node] -= turns[centroid]
            tops.append(top)
    return total


def split_in_tasks(state: DataFrame) -> DataFrame:
    """The totals of all components of ``state``; a task holds a batch of components at a time."""
    columns = ["node", "parent", "top", "turns", *TOTALS, *[f"own_{t}" for t in TOTALS]]

    def finished(table: pa.Table) -> pa.RecordBatch:
        rows = table.to_pydict()
        keys = [(n["a"], n["b"]) for n in rows["node"]]
        at = {key: k for k, key in enumerate(keys)}
        tops = [(n["a"], n["b"]) for n in rows["top"]]
        parent = [-1 if key == top else at[above["a"], above["b"]] for key, top, above in zip(keys, tops, rows["parent"])]
        own = list(zip(*(rows[f"own_{t}"] for t in TOTALS)))
        added = zip(*split_component(parent, rows["turns"], own))
        return pa.RecordBatch.from_pydict({"node": table["node"].combine_chunks(), **{t: pa.array([x + y for x, y in zip(rows[t], new)], pa.int64()) for t, new in zip(TOTALS, added)}})

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            tops = held["top"].combine_chunks()
            last, n = tops[-1], len(tops)
            while n and tops[n - 1] == last:
                n -= 1
            if n:  # the last component may go on in the next batch
                yield finished(held.slice(0, n))
                held = held.slice(n)
        if held is not None and held.num_rows:
            yield finished(held)

    dealt = state.select(*columns).repartition("top").sortWithinPartitions("top")
    return dealt.mapInArrow(solve, f"node {KEY}, " + ", ".join(f"{t} bigint" for t in TOTALS))


def split_large(state: DataFrame, paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each component of ``state`` at its centroid: the centroids' totals, and the parts that are left."""
    whole = state.filter("node = top").select("top", F.col("turns").alias("all_turns"))
    heavy = state.join(whole, "top").filter("2 * turns > all_turns")
    centre = heavy.groupBy("top").agg(F.max_by(F.struct("node", "depth", "conv_id", "turns"), "depth").alias("centre"), F.min("depth").alias("top_depth"))
    centre = stored(centre, "centroids")
    # a node lies below the centroid if its smallest member passes through it; the next node on that way is its new top
    step = paths.select("conv_id", (F.col("depth") - 1).alias("centre_depth"), F.col("parent").alias("passed"), F.col("node").alias("next"))
    asked = state.join(centre, "top").withColumn("centre_depth", F.col("centre.depth"))
    met = asked.join(step, ["conv_id", "centre_depth"], "left")
    below = (F.col("depth") > F.col("centre_depth")) & F.coalesce(F.col("passed") == F.col("centre.node"), F.lit(False))
    met = stored(met.withColumn("below", below).withColumn("central", F.col("node") == F.col("centre.node"))
                 .select(*state.columns, "below", "central", "next"), "split")
    inside = met.filter("below or central").groupBy("top").agg(*[F.sum(f"own_{t}").alias(f"add_{t}") for t in TOTALS])
    done = met.filter("central").join(inside, "top").select("node", *[(F.col(t) + F.col(f"add_{t}")).alias(t) for t in TOTALS])
    way = centre.join(inside, "top").select(
        F.col("centre.conv_id").alias("conv_id"), F.col("centre.depth").alias("upto"), "top_depth", F.col("centre.turns").alias("less"), *[f"add_{t}" for t in TOTALS])
    way = way.join(paths.select("conv_id", "depth", "node"), "conv_id").filter("depth >= top_depth and depth < upto").drop("conv_id", "depth", "upto", "top_depth")
    left = met.filter("not central").join(way, "node", "left").select(
        "node", "parent", "depth", "conv_id", F.when(F.col("below"), F.col("next")).otherwise(F.col("top")).alias("top"),
        (F.col("turns") - F.coalesce("less", F.lit(0))).alias("turns"), *[f"own_{t}" for t in TOTALS],
        *[(F.col(t) + F.coalesce(F.col(f"add_{t}"), F.lit(0))).alias(t) for t in TOTALS])
    return stored(done, "totals"), stored(left, "parts")


def sized(state: DataFrame, task_turns: int) -> tuple[DataFrame, DataFrame]:
    """The nodes of components of at most ``task_turns`` turns, and those of larger ones."""
    large = state.filter((F.col("node") == F.col("top")) & (F.col("turns") > task_turns)).select("top")
    return state.join(large, "top", "left_anti"), state.join(large, "top", "left_semi")


def roll_up(nodes: DataFrame, paths: DataFrame, task_turns: int) -> DataFrame:
    """Subtree totals of all nodes but the root."""
    first = paths.filter("depth = 1").select("conv_id", F.col("node").alias("top"))
    state = stored(nodes.join(first, "conv_id").select(
        "node", "parent", "depth", "conv_id", "top", "turns", *[f"own_{t}" for t in TOTALS], *[F.lit(0).cast("long").alias(t) for t in TOTALS]), "forest")
    totals = None
    while True:
        small, large = sized(state, task_turns)
        solved = split_in_tasks(small)
        totals = solved if totals is None else totals.unionByName(solved)
        if large.isEmpty():
            return totals
        done, state = split_large(large, paths)
        totals = totals.unionByName(done)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, task_turns: int = TASK_TURNS) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): its nodes, and the node at which each conversation ends.

    ``conversations`` lists the ids of all conversations (``conv_id``) if some may have no turns; they end at the root.
    Nodes have ``node``, ``depth``, ``conv_id`` (the smallest member), ``parent_conv_id`` (that of the parent), ``n_convs``,
    ``n_children``, ``n_leaves`` below them or themselves, and ``saved``: characters in their subtree that need not be stored again.
    Without any conversation there are no nodes.
    """
    paths = conversation_paths(turns)
    lone = (turns if conversations is None else conversations).select("conv_id").filter("conv_id is not null").distinct()
    lone = lone.join(paths.filter("depth = 1").select("conv_id"), "conv_id", "left_anti")
    ends = stored(paths.filter("following = 1").select("conv_id", "node").unionByName(lone.select("conv_id", F.expr(ROOT).alias("node"))), "ends")
    nodes = paths.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"), F.sum("following").alias("turns"))
    children = nodes.groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    nodes = stored(nodes.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "own_leaves": F.col("n_children").isNull().cast("long"),
        "own_saved": (F.col("n_convs") - 1) * F.col("chars")}), "nodes")
    root = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).filter("n_convs > 0").crossJoin(
        nodes.agg(F.count_if(F.col("depth") == 1).alias("n_children"), *[F.coalesce(F.sum(f"own_{t}"), F.lit(0)).alias(t) for t in TOTALS]))
    root = root.withColumns({"node": F.expr(ROOT), "depth": F.lit(0).cast("long"), "leaves": F.greatest("leaves", F.lit(1))})
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")).unionByName(
        root.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    named = nodes.join(roll_up(nodes, paths, task_turns), "node").join(above, "parent")
    result = ["node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), "saved"]
    return named.select(*result).unionByName(root.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*result)), ends


def members_digest(ends: DataFrame) -> DataFrame:
    """Per node at which conversations end, the SHA-256 digest of their ids, ascending and joined by commas.

    The ids of a node pass through one hash in order; they are streamed, so that a node may have any number.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for key, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key == node:
                    state.update(b",%d" % conv)
                    continue
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(b"%d" % conv)
            yield named(done)
        if node is not None:
            yield named([(node, state.hexdigest())])

    def named(done: list[tuple]) -> pa.RecordBatch:
        key = pa.struct([("a", pa.int64()), ("b", pa.int64())])
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], key), pa.array([d for _, d in done], pa.string())], ["node", "digest"])

    dealt = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return dealt.mapInArrow(digest, f"node {KEY}, digest string")


def with_members_digest(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """The nodes with ``ends_sha256``; nodes at which no conversation ends have the digest of an empty text."""
    found = nodes.join(members_digest(ends), "node", "left")
    return found.withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256))).drop("digest")
