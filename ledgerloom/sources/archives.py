"""CSV files packed into ZIP archives, read member by member.

An archive is opened where it lies and only its directory and the wanted member are read, so its size doesn't
matter and the members of one archive are spread over tasks.  An archive counts as damaged if its
directory or any member can't be read, is encrypted or uses an unknown compression; it then gives no rows at all.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What reading a damaged, encrypted or unknown archive raises.
PROBLEMS = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError, NotImplementedError, UnicodeDecodeError, csv.Error)
MEMBERS = "archive string, member string, bytes long, problem string"
ROWS_PER_BATCH = 20_000


def open_archive(path: str) -> zipfile.ZipFile:
    """The archive at a path or address that pyarrow can open; nothing but its directory is read yet."""
    system, inner = FileSystem.from_uri(re.sub("^file:/+", "file:///", path)) if ":" in path else (FileSystem.from_uri(f"file://{path}"))
    return zipfile.ZipFile(system.open_input_file(inner))


def reason(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def archive_members(spark: SparkSession, path: str) -> DataFrame:
    """The members of every ``.zip`` file below ``path``; an archive without a readable directory has one row with its ``problem``."""

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for archive in batch["path"]:
                try:
                    with open_archive(archive) as z:
                        found += [(archive, m.filename, m.file_size, None) for m in z.infolist() if not m.is_dir()]
                except PROBLEMS as e:
                    found.append((archive, None, None, reason(e)))
            yield pd.DataFrame(found, columns=["archive", "member", "bytes", "problem"]).astype({"bytes": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true").load(path)
    return files.select("path").mapInPandas(members, MEMBERS)  # the contents are not read


def member_rows(members: DataFrame, columns: Sequence[str], tasks: int) -> DataFrame:
    """The rows of CSV members with a header: ``archive``, ``member``, text ``columns`` by name, and ``problem`` where a member can't be read."""
    columns = list(columns)
    names = ["archive", "member", *columns, "problem"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, member in zip(batch["archive"], batch["member"]):
                rows = []
                try:
                    with open_archive(archive) as z, z.open(member) as raw:
                        for row in csv.DictReader(io.TextIOWrapper(raw, "utf-8-sig", newline="")):
                            rows.append((archive, member, *[row.get(c) or None for c in columns], None))
                            if len(rows) == ROWS_PER_BATCH:
                                yield pd.DataFrame(rows, columns=names)
                                rows = []
                except PROBLEMS as e:
                    rows.append((archive, member, *[None] * len(columns), reason(e)))
                yield pd.DataFrame(rows, columns=names)

    dealt = members.where("problem is null").repartition(tasks, "archive", "member")
    return dealt.select("archive", "member").mapInPandas(read, ", ".join(f"{n} string" for n in names))
