"""Hand the current catalogue on as XML files in the form the service itself uses."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.latest import latest_by_key
from marquee.plans.details import DOC_ORDER, PARSED_TEXT, detail_parse, good_details
from marquee.session import scratch_path
from marquee.sources.xml import scan_xml_records

EXPORTED = ["mt10id", "prfnm", "prfpdfrom", "prfpdto", *PARSED_TEXT[2:]]


def export_catalogue(parsed: DataFrame, folder: str) -> str:
    """Write each show's latest good details as ``<db>`` records in ``<dbs>`` files.

    Every export is a new folder inside ``folder``, whose path is returned; the one with
    the largest number is the current one.  Fields without a value are left out.
    """
    good = good_details(parsed).select(F.col("doc_mt20id").alias("mt20id"), *EXPORTED, *DOC_ORDER)
    path = f"{folder}/export={time.time_ns()}"
    latest_by_key(good, ["mt20id"], DOC_ORDER).select("mt20id", *EXPORTED).write.options(
        rootTag="dbs", rowTag="db", dateFormat="yyyy.MM.dd").xml(path)
    return path


def catalogue_xml_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Export the current catalogue as XML files and read them back."""
    parsed = detail_parse(spark, data_dir)
    schema = parsed.select(F.col("doc_mt20id").alias("mt20id"), *EXPORTED).schema
    return scan_xml_records(spark, export_catalogue(parsed, folder or scratch_path(spark, "export")), schema)
