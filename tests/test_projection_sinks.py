"""Projection operators and the remaining sinks on small built tables."""

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.project import (MissingField, cast_columns, conform, explode_bridge,
                                       explode_records, flatten_struct, project, tag_period,
                                       union_all)
from marquee.sinks.tables import catalog_scan, parquet_append, table_overwrite

SCHEMA = T.StructType([T.StructField("c_custkey", T.LongType()),
                       T.StructField("c_name", T.StringType()),
                       T.StructField("c_acctbal", T.DoubleType())])


def test_conform_matches_names_ignoring_case_and_casts(spark):
    df = spark.createDataFrame([("x", "n/a", "Ann", "7"), ("y", "1.5", "Bo", "8")],
                               "EXTRA string, C_ACCTBAL string, C_NAME string, C_CUSTKEY string")
    got = [tuple(r) for r in conform(df, SCHEMA).orderBy("c_custkey").collect()]
    assert got == [(7, "Ann", None), (8, "Bo", 1.5)]
    with pytest.raises(MissingField):
        conform(df.drop("C_NAME"), SCHEMA)


def test_cast_columns_keeps_order_and_others(spark):
    df = spark.createDataFrame([("1", "a", "1.9"), ("x", "b", "2")], "a string, b string, c string")
    out = cast_columns(df, {"a": "int", "c": "double"})
    assert out.columns == ["a", "b", "c"]
    assert [tuple(r) for r in out.collect()] == [(1, "a", 1.9), (None, "b", 2.0)]


def test_flatten_explode_tag_union(spark):
    df = spark.createDataFrame([(1, (2, 3), ["p", "q"]), (2, (4, 5), [])],
                               "id int, s struct<a:int,b:int>, xs array<string>")
    flat = flatten_struct(df, "s")
    assert flat.columns == ["a", "b", "id", "s", "xs"]
    ex = explode_records(project(df, ["id", "xs"]), "xs")
    assert sorted(tuple(r) for r in ex.collect()) == [(1, "p"), (1, "q")]
    br = explode_bridge(df, F.col("xs"), "id")
    assert br.columns == ["name", "id"] and br.count() == 2
    tagged = tag_period(project(df, ["id"]), "202301")
    assert tagged.columns == ["id", "p_ymd"] and {r.p_ymd for r in tagged.collect()} == {"202301"}
    a = spark.createDataFrame([("1", "x", "2.0")], "C_CUSTKEY string, C_NAME string, C_ACCTBAL string")
    u = union_all(spark, SCHEMA, [a, a, spark.createDataFrame([], SCHEMA)])
    assert u.count() == 2 and u.schema == SCHEMA
    assert union_all(spark, SCHEMA, []).count() == 0


def test_parquet_append_and_table_overwrite(spark, tmp_dir):
    path = f"{tmp_dir}/app"
    parquet_append(spark.range(10), path, files=2)
    parquet_append(spark.range(5), path, files=1, method="coalesce")
    assert spark.read.parquet(path).count() == 15
    name = f"t_{uuid.uuid4().hex[:6]}"
    table_overwrite(spark.range(3), name, files=1, path=f"{tmp_dir}/{name}")
    table_overwrite(spark.range(7), name, files=1, path=f"{tmp_dir}/{name}")
    assert catalog_scan(spark, name).count() == 7


def test_cli_writes_a_report(spark, data_root, tmp_dir):
    import os
    from marquee.cli import run
    out = f"{tmp_dir}/ranks"
    run(spark, "marquee.plans.ranking:booking_rank_load", os.path.join(data_root, "sf0.001"), out, 2)
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(SystemExit):
        run(spark, "os:getcwd", os.path.join(data_root, "sf0.001"), f"{tmp_dir}/x")
