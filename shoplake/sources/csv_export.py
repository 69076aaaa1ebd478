"""Comma-separated exports with a header line.

Columns bind by the header of each file, so exports may reorder columns or add new ones
from one file to the next; every value stays text (typing happens in the load steps);
only an empty field is NULL, so a literal ``NA`` is kept, and surrounding spaces are kept
too. Quotes are doubled inside quoted fields, which may hold line breaks; other fields
hold no quotes.

Large files are read by many tasks, although a line break may lie inside a field. A first
pass counts the quotes in each split of a file. Where the splits before one hold an odd
number together, it begins inside a quoted field. With that known, each task finds the
records of its split by itself; only a record that crosses into the next split is put
together afterwards.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.session import new_work_dir
from shoplake.sources.exports import FILE_PATH, ROW_INDEX

_PARSER = {"quote": '"', "escape": '"', "mode": "FAILFAST", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_BLANK = pa.array(["", "\r"])
#: A split of a file: the file and the byte at which the split starts.
Split = tuple[str, int]


@contextmanager
def _equal_splits(spark: SparkSession) -> Iterator[None]:
    """Both passes cut files alike: always at multiples of the largest split size, not by
    the number of cores that happen to be free."""
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "1")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def _lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value")


def _survey(lines: DataFrame) -> tuple[dict[str, str], dict[Split, int]]:
    """The header line of each file, and the splits that begin inside a quoted field, each
    with the start of the split in which the record around that field begins.

    The driver gets one row per split, of which it schedules a task anyway.
    """
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2
    splits = (lines.withColumn("place", F.monotonically_increasing_id()).groupBy("file", "split")
              .agg(F.sum(odd).alias("odd_lines"), F.min_by("value", "place").alias("first_line")))
    headers: dict[str, str] = {}
    inside: dict[Split, int] = {}
    begun = None
    for file, split, odd_lines, first_line in splits.orderBy("file", "split").collect():
        if file not in headers:
            headers[file], begun = first_line.removeprefix("\ufeff").removesuffix("\r"), None
        if begun is not None:
            inside[file, split] = begun
        if odd_lines:  # else the split lies within one field as a whole, or holds whole records
            begun = split if (begun is None) == (odd_lines % 2 == 1) else None
    return headers, inside


def _records(lines: DataFrame, inside: dict[Split, int]) -> DataFrame:
    """The records of ``lines``, headers included and blank lines left out: file, split,
    ``number`` in the split, ``record``. Parts of a
    record that crosses splits have in ``begun`` the split where it begins; only the first
    part has a number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, number, rest, begun = None, 0, [], None

        def made(file: str, split: int, numbers: range | list, texts: list | pa.Array, begun: int | None = None) -> pa.RecordBatch:
            n = len(texts)
            return pa.RecordBatch.from_arrays([pa.repeat(file, n), pa.repeat(split, n), pa.array(numbers, pa.int64()), pa.array(texts, pa.string()),
                                               pa.array([begun] * n, pa.int64())], names=["file", "split", "number", "record", "begun"])

        def last_part() -> Iterator[pa.RecordBatch]:
            """What is left open at the end of a split: it goes on in the next one."""
            if rest:
                yield made(*at, [None if begun is not None else number], ["\n".join(rest)], at[1] if begun is None else begun)

        for batch in batches:
            files, splits, values = batch.column(0), batch.column(1).to_numpy(), batch.column(2)
            codes = files.dictionary_encode().indices.to_numpy()
            cuts = [0, *(np.flatnonzero((np.diff(codes) != 0) | (np.diff(splits) != 0)) + 1).tolist(), len(batch)]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                if at != (here := (files[start].as_py(), int(splits[start]))):
                    yield from last_part()
                    at, number, rest = here, 0, []
                    begun = inside.get(at)
                part = values.slice(start, stop - start)
                odd = pc.count_substring(part, '"').to_numpy(zero_copy_only=False) % 2
                quoted = bool(rest) or begun is not None
                open_before = (np.cumsum(odd) - odd + quoted) % 2
                if not quoted and not odd.any():
                    part = part.filter(pc.invert(pc.is_in(part, _BLANK)))
                    yield made(*at, range(number, number + len(part)), part)
                    number += len(part)
                    continue
                texts, starts = part.to_pylist(), np.flatnonzero(open_before == 0).tolist()
                first = starts[0] if starts else len(texts)
                rest += texts[:first]
                still_open = (open_before[-1] + odd[-1]) % 2 == 1
                if first < len(texts) or not still_open:
                    if begun is not None:
                        yield made(*at, [None], ["\n".join(rest)], begun)
                        rest, begun = [], None
                    bounds = [*starts, len(texts)]
                    whole = ["\n".join(rest)] if rest else []
                    whole += ["\n".join(texts[a:b]) for a, b in zip(bounds, bounds[1:])]
                    rest = [whole.pop()] if still_open else []
                    whole = [x for x in whole if x not in ("", "\r")]
                    yield made(*at, range(number, number + len(whole)), whole)
                    number += len(whole)
        yield from last_part()

    return lines.mapInArrow(run, "file string, split long, number long, record string, begun long")


def _fields(header: tuple[str, ...], required: list[str]) -> list[Column]:
    """The ``required`` columns of the text ``record``. Where lines end in CR LF, so do those
    within fields, and become LF."""
    text = F.when(F.endswith("record", F.lit("\r")), F.replace(F.expr("left(record, length(record) - 1)"), F.lit("\r\n"), F.lit("\n"))).otherwise(F.col("record"))
    fields = F.from_csv(text, ", ".join(f"`{c.replace('`', '``')}` STRING" for c in header), _PARSER)
    return [fields[c].alias(c) for c in required]


def _staged(spark: SparkSession, files: list[str], header: tuple[str, ...], inside: dict[Split, int], required: list[str]) -> DataFrame:
    """The ``required`` columns of all records in ``files``, with file, split and number."""
    path, own = new_work_dir(spark, "csv_records"), set(files)
    inside = {split: begun for split, begun in inside.items() if split[0] in own}
    records = _records(_lines(spark, [unquote(f) for f in files]), inside).where("split > 0 or number > 0 or number is null")
    place = [F.col(c).alias(f"_{c}") for c in ("file", "split", "number")]
    whole, part = f"{path}/whole", f"{path}/parts"
    records.where("begun is null").select(*place, *_fields(header, required)).write.parquet(whole)
    rows = spark.read.parquet(whole)
    if not inside:
        return rows
    records.where("begun is not null").write.parquet(part)
    parts = F.array_sort(F.collect_list(F.struct("split", "record")))
    joined = (spark.read.parquet(part).groupBy("file", F.col("begun").alias("split"))
              .agg(F.max("number").alias("number"), F.array_join(F.transform(parts, lambda p: p["record"]), "\n").alias("record")))
    return rows.unionByName(joined.select(*place, *_fields(header, required)))


def read_csv(spark: SparkSession, path: str, required: list[str], positions: bool = False) -> DataFrame:
    """Read all files under ``path`` and return the ``required`` columns as text.

    A required column missing from any file's header is an error; other columns are
    dropped. The records are written once as Parquet to the shared working folder, so
    malformed ones fail here and later scans read only the columns in use. With ``positions``
    each row also has its file and its place in it, as Parquet exports do, to number rows in
    file order.
    """
    with _equal_splits(spark):
        headers, inside = _survey(_lines(spark, path))
        by_header: dict[tuple[str, ...], list[str]] = {}
        for file, line in headers.items():
            by_header.setdefault(tuple(next(csv.reader([line]))), []).append(file)
        if not by_header:
            raise ValueError(f"no export files at {path}")
        for header, files in by_header.items():
            if missing := [c for c in required if c not in header]:
                raise ValueError(f"export file {files[0]} lacks required columns: {missing}")
        rows = reduce(DataFrame.unionByName, [_staged(spark, files, header, inside, required) for header, files in by_header.items()])
    if not positions:
        return rows.select(*required)
    # One row per split: the records before it in its file, without the header.
    before = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("_file", "_split").agg(F.count(F.lit(1)).alias("_rows"), F.min("_number").alias("_first"))
               .select("_file", "_split", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_offset")))
    return rows.join(F.broadcast(offsets), ["_file", "_split"]).select(*required, F.col("_file").alias(FILE_PATH), (F.col("_number") + F.col("_offset")).alias(ROW_INDEX))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as comma-separated files with a header, quoting where needed."""
    (df.write.option("header", "true").option("quote", '"').option("escape", '"')
       .option("encoding", "UTF-8").option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false").mode("errorifexists").csv(path))
