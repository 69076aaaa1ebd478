"""Reading comma-separated exports by many tasks. All rows are made up for the tests."""

import csv
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoplake.operators.numbering import number_in_file_order
from shoplake.sources import csv_export
from shoplake.sources.csv_export import read_csv

PIECES = ["plain", "", " edge ", "NA", "a,b", 'say "hi"', "two\nlines", "\n\n", '",\n"', "é", "1\n2\n3\n4\n5\n6\n7\n8\n9" * 9]


@pytest.fixture
def small_splits(spark):
    """Splits of a few lines, so that records cross them in every way."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(n) for n in names]
    for name in names:
        spark.conf.set(name, "400")
    yield
    for name, value in zip(names, before, strict=True):
        spark.conf.set(name, value)


def write(path, rows, end="\n"):
    """Quotes are used where a field needs them; NULL is an empty field."""
    with open(path, "w", encoding="utf-8", newline="") as f:
        csv.writer(f, lineterminator=end).writerows(rows)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_file_read_by_many_tasks_keeps_every_row_in_order(spark, tmp_dir, small_splits, end):
    random.seed(4)
    rows = [[str(i), random.choice(PIECES), random.choice(PIECES)] for i in range(400)]
    write(f"{tmp_dir}/a.csv", [["id", "x", "y"], *rows[:300]], end)
    Path(tmp_dir, "a.csv").open("a", newline="").write(end + end)  # blank lines are no rows
    write(f"{tmp_dir}/b.csv", [["y", "note", "id", "x"], *[[y, "-", i, x] for i, x, y in rows[300:]]], end)
    read = read_csv(spark, tmp_dir, ["id", "x", "y"], positions=True)
    got = number_in_file_order(read, "n").orderBy("n").collect()
    assert [r.n for r in got] == list(range(1, 401))
    assert [[r.id, r.x or "", r.y or ""] for r in got] == rows
    lines = csv_export._lines(spark, tmp_dir)
    assert lines.select("file", "split").distinct().count() > 20
    assert lines.select(F.spark_partition_id()).distinct().count() > 20


def test_rows_equal_those_of_one_task_per_file(spark, tmp_dir, small_splits):
    random.seed(5)
    write(f"{tmp_dir}/a.csv", [["id", "x"], *[[str(i), random.choice(PIECES)] for i in range(300)]])
    whole = (spark.read.option("header", "true").option("multiLine", "true").option("quote", '"').option("escape", '"')
             .schema("id string, x string").csv(tmp_dir))
    assert sorted(map(tuple, read_csv(spark, tmp_dir, ["id", "x"]).collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_malformed_rows_fail_and_empty_files_do_not(spark, tmp_dir):
    Path(tmp_dir, "empty.csv").write_text("")
    Path(tmp_dir, "header.csv").write_text("﻿id,x\n", encoding="utf-8")
    assert read_csv(spark, tmp_dir, ["id"]).count() == 0
    Path(tmp_dir, "short.csv").write_text("id,x\n1\n")
    with pytest.raises(Exception, match="MALFORMED_CSV_RECORD"):
        read_csv(spark, tmp_dir, ["id"])
