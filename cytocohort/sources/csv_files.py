"""CSV files of any size on disk, read in splits, with line breaks inside quotes.

Spark cuts a large file into splits at line breaks, and a line break may lie
inside a quoted field. Whether a split starts inside quotes follows from the
quotes before it: every field has an even number of them, since quotes within a
field are doubled. So one pass counts lines and quotes per split, which gives
each split its first line number and its state, and a second pass cuts records.
Records that lie in several splits are put together from their parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_RECORDS = "place long, line_no long, line string, opened boolean, closed boolean"
_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
_BATCH_ROWS = 4096


def _cut_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from lines that come split by split, in order.

    A split's first record may be opened by an earlier split, and its last one
    closed by a later split.
    """
    out: list[tuple] = []
    place, number, inside = None, 0, False
    held: list[str] = []  # the lines of the current record
    start, opened = 0, True

    def sent() -> pa.RecordBatch:
        columns = zip(*out, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)], names=["place", "line_no", "line", "opened", "closed"]
        )

    for batch in batches:
        for own, before, odd, line in zip(*[batch.column(i).to_pylist() for i in range(4)], strict=True):
            if own != place:
                if held:
                    out.append((place, start, "\n".join(held), opened, False))
                place, number, inside, held = own, before, odd, []
            number += 1
            if not held:
                start, opened = number, not inside
            held.append(line)
            if line.count('"') % 2:
                inside = not inside
            if not inside:
                out.append((place, start, "\n".join(held), opened, True))
                held = []
            if len(out) >= _BATCH_ROWS:
                yield sent()
                out = []
    if held:
        out.append((place, start, "\n".join(held), opened, False))
    if out:
        yield sent()


def read_csv_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """file_name, line_no, line: every record of CSV files, as text.

    ``line_no`` is the line of the file on which the record starts, from 1; the
    header is line 1. ``line`` keeps line breaks within quotes, and a carriage
    return at its end. Blank lines between records are left out. ``path`` names
    files or folders. Quotes within a field must be doubled and the field quoted.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    file_name, split = F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split")
    lines = lines.select(file_name, split, F.col("value").alias("line"))
    quotes = F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"'), F.lit("")))
    sizes = lines.groupBy("file_name", "split").agg(F.count("*").alias("lines"), F.sum(quotes).alias("quotes"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # one short row for each split, so it is a millionth of the input
    splits = F.broadcast(
        sizes.select(
            "file_name", "split", F.xxhash64("file_name", "split").alias("place"),
            F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"),
            (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("odd"),
        )
    )
    found = (
        lines.join(splits, ["file_name", "split"])
        .select("place", "before", "odd", "line")
        .mapInArrow(_cut_records, _RECORDS)
        .join(splits.select("place", "file_name"), "place")
        .select("file_name", "line_no", "line", "opened", "closed")
    )
    whole = F.col("opened") & F.col("closed")
    # at most two parts of records for each split
    record = F.last(F.when(F.col("opened"), F.col("line_no")), ignorenulls=True).over(Window.partitionBy("file_name").orderBy("line_no"))
    joined = (
        found.where(~whole)
        .withColumn("record", record)
        .groupBy("file_name", "record")
        .agg(F.array_join(F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n").alias("line"))
        .select("file_name", F.col("record").alias("line_no"), "line")
    )
    records = found.where(whole).select("file_name", "line_no", "line").union(joined)
    return records.where(~F.col("line").isin("", "\r"))
