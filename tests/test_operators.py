"""Operator behaviour on small inputs built in the tests (all rows made up)."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shoplake import schema as S
from shoplake.functions.columns import parse_iso_timestamp
from shoplake.operators.lookups import fill_from_lookup, latest_mapping, remap_key
from shoplake.functions.columns import parse_timestamp
from shoplake.operators.numbering import number_by_order, number_in_file_order
from shoplake.operators.ranking import count_strictly_better, running_total
from shoplake.operators.typing import cast_to_schema
from shoplake.sources.exports import read_with_position
from shoplake.sources.payloads import latest_name_lookup


def test_file_order_numbering_ignores_splits(spark, tmp_dir):
    rows = [(i, random.Random(i).random()) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, v double").repartitionByRange(7, "id").sortWithinPartitions("id")
    df.write.option("parquet.block.size", 4096).parquet(f"{tmp_dir}/many")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        numbered = number_in_file_order(read_with_position(spark, f"{tmp_dir}/many"), "n")
        got = {r["id"]: r["n"] for r in numbered.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i: i + 1 for i in range(5000)}


def test_numbering_of_an_empty_export(spark, tmp_dir):
    spark.createDataFrame([], "id long").write.parquet(f"{tmp_dir}/empty")
    assert number_in_file_order(read_with_position(spark, f"{tmp_dir}/empty"), "n").count() == 0


def test_remap_key(spark):
    df = spark.createDataFrame([("AA",), ("aa",), ("ZZ",), (None,), ("BB",)], "code string")
    mapping = latest_mapping(spark.createDataFrame([("AA", 1), ("BB", 2), ("AA", 3)], "code string, k long"),
                             "code", "k")
    out = remap_key(df, "code", mapping, "code", "k")
    assert sorted(out.collect(), key=str) == sorted([(3,), (None,), (None,), (None,), (2,)], key=str)


def test_fill_from_lookup(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", ""), (3, "c", " "), (4, "d", "Kept"), (5, "zz", None)],
                               "id long, slug string, name string")
    lk = spark.createDataFrame([("a", "A"), ("b", " B "), ("c", "C"), ("d", "D")], "slug string, name string")
    out = {r["id"]: r["name"] for r in fill_from_lookup(df, "name", "slug", lk, "slug", "name").collect()}
    assert out == {1: "A", 2: " B ", 3: " ", 4: "Kept", 5: None}


def test_payload_latest_entry_wins(spark):
    bodies = [(1, '[{"slug": "a", "name": "Old", "rank": 1}, {"slug": "a", "name": "Mid"}]'),
              (2, '[{"slug": "A", "name": "Upper"}, {"slug": "a", "name": " New ", "url": "x"}]')]
    lookup = latest_name_lookup(spark.createDataFrame(bodies, "payload_id long, body string"))
    assert dict(lookup.collect()) == {"a": " New ", "A": "Upper"}


@pytest.mark.parametrize("body", ['{"slug": "a", "name": "x"}', "not json", "[1, 2]", "[null]"])
def test_payload_that_is_not_an_array_of_objects_fails(spark, body):
    df = spark.createDataFrame([(1, body)], "payload_id long, body string")
    with pytest.raises(Exception):
        latest_name_lookup(df).collect()


def test_cast_to_schema_truncates_and_checks(spark):
    details = spark.createDataFrame([(1, 1, 7, 2.56, 4.0), (2, 1, None, None, 0.99)],
                                    "product_details_id long, product_id long, stock int, rating double, "
                                    "weight double")
    out = cast_to_schema(details, S.PRODUCT_DETAILS).collect()
    assert [(r.rating, r.weight) for r in out] == [(2, 4), (None, 0)]
    long_name = spark.createDataFrame([(1, "x" * 256, D("1.00"), None)],
                                      "product_id long, name string, price decimal(10,2), category_id long")
    with pytest.raises(Exception):
        cast_to_schema(long_name, S.PRODUCTS).collect()


def test_parse_iso_timestamp(spark):
    df = spark.createDataFrame([("2024-03-01",), ("2024-03-01 10:11:12",), ("2024-03-01T10:11:12",), (None,)],
                               "t string")
    got = [r[0] for r in df.select(parse_iso_timestamp("t")).collect()]
    assert got == [dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1, 10, 11, 12),
                   dt.datetime(2024, 3, 1, 10, 11, 12), None]
    for bad in ["x", "03/01/2024", "2024-02-30", "2024-03-01 10:11"]:
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "t string").select(parse_iso_timestamp("t")).collect()


def test_running_total_matches_a_sort(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = {r.id: r.run for r in running_total(df, [F.col("v").desc(), F.col("id").asc()], "v", "run").collect()}
    acc, expected = 0, {}
    for i, v in sorted(rows, key=lambda t: (-t[1], t[0])):
        acc += v
        expected[i] = acc
    assert got == expected


def test_count_strictly_better_shares_ties(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 7), (4, 1)], "id long, v long")
    got = {r.id: r.b for r in count_strictly_better(df, "v", True, "b").collect()}
    assert got == {3: 0, 1: 1, 2: 1, 4: 3}


def test_number_by_order_is_gap_free(spark):
    rows = [(i, random.Random(i).randint(0, 9)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, g long")
    got = {r.id: r.n for r in number_by_order(df, [F.col("g").asc(), F.col("id").desc()], "n").collect()}
    expected = {i: k + 1 for k, (i, _) in enumerate(sorted(rows, key=lambda t: (t[1], -t[0])))}
    assert got == expected


def test_parse_timestamp_with_a_pattern(spark):
    df = spark.createDataFrame([("01/03/2024 10:00",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t", "dd/MM/yyyy HH:mm")).collect()]
    assert got == [dt.datetime(2024, 3, 1, 10, 0), None]
    with pytest.raises(Exception):
        spark.createDataFrame([("2024-03-01",)], "t string").select(parse_timestamp("t", "dd/MM/yyyy HH:mm")) \
            .collect()


def test_name_and_email_keys_ignore_any_white_space(spark):
    from shoplake.functions.columns import email_key, name_key
    df = spark.createDataFrame([("  ÉVA  de　la  Cruz\t", " Ana@Example.COM ")], "n string, e string")
    row = df.select(name_key("n").alias("n"), email_key("e").alias("e")).first()
    assert (row.n, row.e) == ("éva de la cruz", "ana@example.com")


def test_landed_payload_files_later_file_wins(spark, tmp_dir):
    # Made-up catalog responses, one per file; file names give the landing order.
    import os
    from shoplake.sources.payloads import read_json_lookup
    os.makedirs(f"{tmp_dir}/payloads")
    with open(f"{tmp_dir}/payloads/2025-11-01.json", "w") as f:
        f.write('[\n  {"slug": "toys", "name": "Toys", "rank": 1},\n  {"slug": "garden", "name": "Garden"}\n]\n')
    with open(f"{tmp_dir}/payloads/2025-11-08.json", "w") as f:
        f.write('[{"slug": "toys", "name": " Toys & Games ", "url": "x"}]')
    got = dict(read_json_lookup(spark, f"{tmp_dir}/payloads").collect())
    assert got == {"toys": " Toys & Games ", "garden": "Garden"}


def test_add_surrogate_key_uses_file_order_unless_an_order_is_given(spark, tmp_dir):
    from shoplake.operators.numbering import add_surrogate_key
    spark.createDataFrame([(30,), (10,), (20,)], "v long").coalesce(1).write.parquet(f"{tmp_dir}/keys")
    by_file = add_surrogate_key(read_with_position(spark, f"{tmp_dir}/keys"), "k")
    assert sorted((r.v, r.k) for r in by_file.collect()) == [(10, 2), (20, 3), (30, 1)]
    by_value = add_surrogate_key(spark.read.parquet(f"{tmp_dir}/keys"), "k", [F.col("v").asc()])
    assert sorted((r.v, r.k) for r in by_value.collect()) == [(10, 1), (20, 2), (30, 3)]
