"""Large files, many periods and uneven keys: split, published and read in parallel."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.dates import format_datetime
from marquee.plans.details import parse_details, show_detail_upsert
from marquee.plans.export import catalogue_xml_export, export_catalogue
from marquee.sources.xml import fetch_status, parse_envelope, scan_xml_records


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_one_xml_file_is_parsed_by_many_tasks(spark, tmp_dir):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("mt20id", "prfnm")])
    made = "".join(f"<db><mt20id>PF{i}</mt20id><prfnm>a &lt;b&gt; {i}\n é😀</prfnm></db>\n" for i in range(5000))
    body = f"<?xml version='1.0' encoding='UTF-8'?>\n<dbs>{made}</dbs>"
    with open(os.path.join(tmp_dir, "large.xml"), "w", encoding="utf-8") as f:
        f.write(body)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, "20000")
        got = scan_xml_records(spark, tmp_dir, schema)
        assert got.select(F.spark_partition_id()).distinct().count() > 5
        whole = spark.createDataFrame([(body,)], "body string").select(
            F.explode(parse_envelope(F.col("body"), ["mt20id", "prfnm"])["db"]).alias("r")).select("r.*")
        assert rows(got) == rows(whole) and got.count() == 5000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_exported_texts_come_back_unchanged(spark, data_root, tmp_dir):
    texts = ["a & b <c> 'd' \"e\"", "x\r\ny\n\nz\tw", "é é", "]]> --> </db>", "a  b"]
    docs = spark.createDataFrame(
        [(i, "20240101", f"PF{i}", dt.datetime(2024, 1, 1), 200, "<dbs><db><mt20id>PF%d</mt20id><prfnm>%s</prfnm>"
          "<prfpdto>2024.02.03</prfpdto></db></dbs>" % (i, t.replace("&", "&amp;").replace("<", "&lt;")
                                                       .replace(">", "&gt;").replace("\r", "&#13;")))
         for i, t in enumerate(texts)],
        "fetch_id long, run_date string, mt20id string, fetched_at timestamp_ntz, http_status int, body string")
    parsed = parse_details(docs)
    assert {r.prfnm for r in parsed.collect()} == set(texts)
    back = scan_xml_records(spark, export_catalogue(parsed, tmp_dir), T.StructType([
        T.StructField("mt20id", T.StringType()), T.StructField("prfnm", T.StringType()),
        T.StructField("prfpdto", T.DateType()), T.StructField("area", T.StringType())]))
    assert rows(back) == [(f"PF{i}", t, dt.date(2024, 2, 3), None) for i, t in enumerate(texts)]
    shared = ["mt20id", "mt10id", "prfnm", "prfpdfrom", "prfpdto", "fcltynm", "prfcast", "genrenm"]
    for _ in range(2):
        got = catalogue_xml_export(spark, f"{data_root}/odd", tmp_dir)
        assert rows(got.select(*shared)) == rows(show_detail_upsert(spark, f"{data_root}/odd").select(*shared))


@pytest.mark.parametrize("body, reason", [
    ("<dbs><db/></dbs>", None), ("<dbs/>", None), ("<dbs a='1'/>", None),
    ("<!-- </dbs> --><dbs><db><a><![CDATA[</dbs>]]></a></db></dbs>", None),
    ("<dbs><db/></dbs><dbs><db/></dbs>", "malformed"), ("<dbs><db/></dbs> junk </dbs>", "malformed"),
    ("<dbs/><dbs/>", "malformed"), ("<dbs/><dbs></dbs>", "malformed"), ("<db/>", "malformed")])
def test_only_one_root(spark, body, reason):
    frame = spark.createDataFrame([(body,)], "body string")
    parsed = parse_envelope(F.col("body"), ["a"])
    assert frame.select(fetch_status(F.lit(200), F.col("body"), parsed)).first()[0] == reason


def test_times_that_the_session_zone_skips(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.range(1).select(F.expr("timestamp_ntz'2024-03-10 02:30:05'").alias("t")).select(
            format_datetime(F.col("t"), "yyyy-MM-dd HH:mm:ss"), format_datetime(F.col("t")),
            format_datetime(F.lit(None).cast("date"))).first()
        assert tuple(got) == ("2024-03-10 02:30:05", "20240310", None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
