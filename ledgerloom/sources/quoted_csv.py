"""CSV files whose quoted fields may hold line breaks, read in parallel.

A line break ends a record only if the quotes before it, counted from the start of the file, are even in number.  So
large files can be split anywhere: a first pass counts the quotes of every split, whose sums tell whether a
split begins inside a field.  The second pass joins lines to records within each split.  Only the pieces of
records that cross a border, at most two per split, are brought together afterwards.

Quotes inside fields are doubled.  No other character has a special meaning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIECES = "file_path string, split long, nth long, record string, begins boolean, ends boolean"
#: Stands for a field without any characters, not even quotes.
NOTHING = "\x00"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record below ``path`` as text: ``file_path``, ``split`` and ``nth`` (its place), ``record``, and whether it is ``complete``.

    The last record of a file is incomplete if it ends inside quotes.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("split"), "value",
        F.monotonically_increasing_id().alias("id"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    splits = lines.groupBy("file_path", "split").agg(F.sum(quotes).alias("quotes"))  # one row per split
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_path", "split", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("inside"))

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, out = None, [], []

        def piece(begins: bool, ends: bool) -> tuple:
            return (*place, nth, "\n".join(held), begins, ends)

        def batch() -> pa.RecordBatch:
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
            columns = list(zip(*out)) or [[]] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [p.split()[0] for p in PIECES.split(", ")])

        for rows in batches:
            for file, split, value, opened in zip(*(c.to_pylist() for c in rows.columns)):
                if (file, split) != place:
                    if held:
                        out.append(piece(begun, False))
                    place, held, nth, begun, inside = (file, split), [], 0, not opened, opened
                held.append(value)
                if value.count('"') % 2:
                    inside = not inside
                if not inside:
                    out.append(piece(begun, True))
                    held, nth, begun = [], nth + 1, True
            yield batch()
            out = []
        if held:
            out.append(piece(begun, False))
            yield batch()

    in_order = lines.join(splits, ["file_path", "split"]).sortWithinPartitions("file_path", "split", "id")  # a join may shuffle the lines
    pieces = in_order.select("file_path", "split", "value", "inside").mapInArrow(join_lines, PIECES)
    whole = pieces.where("begins and ends").select("file_path", "split", "nth", "record", F.lit(True).alias("complete"))
    cut = pieces.where("not (begins and ends)")
    upto = Window.partitionBy("file_path").orderBy("split", "nth")
    cut = cut.withColumn("number", F.sum(F.col("begins").cast("int")).over(upto)).groupBy("file_path", "number").agg(
        F.min(F.struct("split", "nth")).alias("at"), F.array_sort(F.collect_list(F.struct("split", "nth", "record"))).alias("parts"), F.max("ends").alias("complete"))
    return whole.unionByName(cut.select("file_path", "at.split", "at.nth", F.array_join("parts.record", "\n").alias("record"), "complete"))


def read_quoted_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The fields of comma-separated files with a header as text ``columns``, and the records that can't be read.

    ``""`` is an empty text and nothing at all is null.  A record is unreadable if it has another number of fields or ends inside quotes.
    """
    records = read_records(spark, path).where("split > 0 or nth > 0")
    fields = F.from_csv("record", F.lit(", ".join(f"f{k} string" for k in range(len(columns) + 1))), {
        "quote": '"', "escape": '"', "nullValue": NOTHING, "emptyValue": "", "maxCharsPerColumn": "-1"})
    # outside quotes, commas part the fields
    unquoted = F.regexp_replace("record", '"[^"]*+"', "")
    n = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","))) + 1
    good = F.col("complete") & (n == len(columns))
    rows = records.where(good).select(fields.alias("f")).select(*[F.col(f"f.f{k}").alias(c) for k, c in enumerate(columns)])
    return rows, records.where(~good).select("file_path", "record")
