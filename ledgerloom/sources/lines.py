"""Landed text files held as a table of lines (``file_name, file_modified, encoding, line_no, line``).

Splitting, header handling and field typing are column expressions over the
line table, so every file and every line is processed in parallel; nothing
is read on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import text


def in_folder(lines: DataFrame, folder: str, suffix: str | None = None) -> DataFrame:
    """Lines of files directly under ``folder`` (for example ``landing/sales``), optionally by suffix."""
    prefix = folder.rstrip("/") + "/"
    cond = F.col("file_name").startswith(prefix) & ~F.substring_index(F.col("file_name"), prefix, -1).contains("/")
    if suffix:
        cond = cond & F.col("file_name").endswith(suffix)
    return lines.where(cond)


def fields(line: Column, separator: str) -> Column:
    """Split a line on a literal separator, keeping empty trailing fields."""
    return F.split(line, "\\Q" + separator + "\\E", -1)


def data_lines(lines: DataFrame, separator: str, n_fields: int | None = None, header_lines: int = 1) -> DataFrame:
    """Non-empty lines after the header, with their fields (``_f``) and field count (``_n``).

    With ``n_fields`` only lines of exactly that many fields are kept.
    """
    d = lines.where((F.col("line_no") > header_lines) & (F.col("line") != "")).withColumn("_f", fields(F.col("line"), separator))
    d = d.withColumn("_n", F.size("_f"))
    return d.where(F.col("_n") == n_fields) if n_fields is not None else d


def named_fields(d: DataFrame, names: Sequence[str], clean: bool = True) -> DataFrame:
    """Expose the split fields as named text columns; stripped, empty as null when ``clean``."""
    cols = {}
    for i, n in enumerate(names):
        v = F.get(F.col("_f"), i)
        cols[n] = text.empty_to_null(text.strip(v)) if clean else text.empty_to_null(v)
    return d.withColumns(cols)
