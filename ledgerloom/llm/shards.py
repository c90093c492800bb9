"""Shards of nearly equal bytes by k-d tree partitioning over document metadata.

The tree starts with all documents and splits every node at the weighted median of
its widest dimension until there are as many leaves as shards.  Medians are found by
distributed histograms: all nodes of a level share one pass per refinement, and only
the histograms, whose size depends on the number of shards, reach the driver.

Equal texts stay together unless their bytes exceed a small share of a shard; such
groups are dealt out in parts so that sizes stay near equal.  A null text has size 1,
like an empty one.  Null metadata counts as 0.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored

BINS = 1024
#: A group of equal texts up to this share of a shard's bytes is never divided.
WHOLE_SHARE = 0.01
ORDER_BITS = 20


def spread(value: Column) -> Column:
    """The value with random low bits appended, so that ties can be cut anywhere."""
    return F.shiftleft(value.cast("long"), ORDER_BITS) + F.pmod(F.xxhash64("part", value), F.lit(1 << ORDER_BITS))


def weighted_cuts(nodes: DataFrame, split: dict[int, tuple[str, float]], dims: list[str]) -> dict[int, int]:
    """Per node the coordinate below which the given share of its weight lies, on the dimension to split."""
    chosen = F.create_map(*[F.lit(x) for n, (d, _) in split.items() for x in (n, dims.index(d))])
    axis = F.element_at(F.array(*dims), F.element_at(chosen, F.col("node")) + 1)
    on = nodes.filter(F.col("node").isin(list(split))).select("node", axis.alias("x"), "weight")
    bounds = {r["node"]: [r["lo"], r["hi"] + 1, 0.0, r["w"] * split[r["node"]][1]] for r in
              on.groupBy("node").agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.sum("weight").alias("w")).collect()}
    while open_nodes := {n: b for n, b in bounds.items() if b[1] - b[0] > 1}:
        width = {n: max(1, -(-(hi - lo) // BINS)) for n, (lo, hi, _, _) in open_nodes.items()}
        ranges = F.create_map(*[x for n, (lo, hi, _, _) in open_nodes.items() for x in
                                (F.lit(n), F.array(F.lit(lo).cast("long"), F.lit(hi).cast("long"), F.lit(width[n]).cast("long")))])
        r = F.element_at(ranges, F.col("node"))
        inside = on.filter(F.col("node").isin(list(open_nodes))).withColumn("r", r).filter((F.col("x") >= F.col("r")[0]) & (F.col("x") < F.col("r")[1]))
        bins: dict[int, list] = {}
        for row in inside.groupBy("node", F.expr("(x - r[0]) div r[2]").alias("bin")).agg(F.sum("weight").alias("w")).collect():
            bins.setdefault(row["node"], []).append((row["bin"], row["w"]))
        for n, (lo, hi, below, want) in open_nodes.items():
            for b, w in sorted(bins.get(n, [])):
                if below + w >= want:
                    break
                below += w
            at = lo + b * width[n]
            bounds[n] = [at, min(at + width[n], hi), below, want] if width[n] > 1 else [at, at + 1, below, want]
    return {n: b[0] for n, b in bounds.items()}


def kd_leaves(points: DataFrame, dims: list[str], leaves: int) -> DataFrame:
    """Leaf number per row of ``points`` (``weight`` and integer coordinates), leaves of nearly equal weight."""
    spans = points.agg(*[F.array(F.percentile_approx(d, [0.02, 0.98], 1000)).alias(d) for d in dims]).first()
    whole = {d: max(1, spans[d][0][1] - spans[d][0][0]) if spans and spans[d][0] else 1 for d in dims}
    leaf = F.lit(0)
    counts = {0: leaves}
    while max(counts.values()) > 1:
        nodes = points.withColumn("node", leaf)
        seen = nodes.groupBy("node").agg(*[F.percentile_approx(d, [0.02, 0.98], 200).alias(d) for d in dims]).collect()
        split = {}
        for r in seen:
            if (n := counts[r["node"]]) > 1:
                widest = max(dims, key=lambda d: (r[d][1] - r[d][0]) / whole[d])
                split[r["node"]] = (widest, (n // 2) / n)
        if not split:
            break
        cuts = weighted_cuts(nodes, split, dims)
        step, after = F.lit(None).cast("int"), {n: c for n, c in counts.items() if n not in split}
        for n, (d, _) in split.items():
            left = counts[n] // 2
            step = F.when((leaf == n) & (F.col(d) > cuts[n]), n + left).otherwise(step)
            after |= {n: left, n + left: counts[n] - left}
        points = points.withColumn("leaf", F.coalesce(step, leaf)) if "leaf" not in points.columns else points.withColumn("leaf", F.coalesce(step, F.col("leaf")))
        leaf, counts = F.col("leaf"), after
    return points if "leaf" in points.columns else points.withColumn("leaf", F.lit(0))


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                    metadata: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Per document its id, size, text checksum, ``shard`` and gapless ``slot`` in the shard.

    The dimensions are the id, the size and hashes of the ``metadata`` columns that exist.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    keys = [F.pmod(F.xxhash64(c), F.lit(1 << 16)).alias(f"m{k}") for k, c in enumerate(metadata) if c in docs.columns]
    rows = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(text).cast("long") + 1).alias("size"),
                              F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"), *keys), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    limit = max(1, int(total / shards * WHOLE_SHARE))
    group = ["text_hash", "size"]
    sizes = rows.groupBy(*group).agg(F.count("*").alias("copies"))
    large = F.broadcast(sizes.filter((F.col("copies") > 1) & (F.col("copies") * F.col("size") > limit)))  # at most shards / WHOLE_SHARE groups
    parts = F.ceil(F.coalesce("copies", F.lit(1)) * F.col("size") / limit)
    named = rows.join(large, group, "left").withColumn("part", F.xxhash64(*group, F.pmod(F.xxhash64("doc_id"), parts))).drop("copies")
    first = [F.min_by(c, "doc_id").alias(c) for c in ("doc_id", "size", *[f"m{k}" for k in range(len(keys))])]
    units = named.groupBy("part").agg(F.sum("size").alias("weight"), *first)
    dims = ["doc_id", "size", *[f"m{k}" for k in range(len(keys))]]
    points = stored(units.select("part", "weight", *[spread(F.coalesce(F.col(d), F.lit(0))).alias(d) for d in dims]), "points")
    placed = named.select("doc_id", "size", "text_crc32", "part").join(kd_leaves(points, dims, shards).select("part", F.col("leaf").alias("shard")), "part")
    return with_slots(placed.drop("part"), shards)


def with_slots(placed: DataFrame, shards: int) -> DataFrame:
    """Number the rows of each shard from 0 without gaps; no task numbers a whole shard."""
    from pyspark.sql import Window

    rows = placed.count()
    buckets = max(1, rows // 20_000)
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    counts = placed.groupBy("shard", "bucket").count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    nth = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32"))
    return placed.join(starts, ["shard", "bucket"]).withColumn("slot", F.col("first") + nth - 1).drop("bucket", "first")
