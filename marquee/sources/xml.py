"""XML documents held in a string column (landed API responses).

The service answers with ``<dbs>`` envelopes of ``<db>`` records.  Bodies
are parsed with Spark's ``from_xml`` against a *declared* schema whose
record list is always an array, so zero, one and many records parse the
same way.  ``from_xml`` does not prune nested fields, so each reader passes
only the fields it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of one listing record, in the order the service sends them.
LISTING_FIELDS = ["mt20id", "prfnm", "prfpdfrom", "prfpdto", "fcltynm",
                  "poster", "area", "genrenm", "openrun", "prfstate"]

# Fields of one show-detail record kept as text, in the service's order.
DETAIL_FIELDS = ["mt20id", "mt10id", "prfnm", "prfpdfrom", "prfpdto",
                 "fcltynm", "prfcast", "prfcrew", "prfruntime", "prfage",
                 "entrpsnm", "pcseguidance", "genrenm", "prfstate", "openrun",
                 "poster", "area", "child", "dtguidance", "updatedate"]

# An XML prolog (optional) and then the <dbs> root element.
# Comments may stand before and after it, nothing else.
_COMMENTS = r"(<!--(?s:.*?)-->\s*)*"
_ROOT = rf"^\s*(<\?xml[^>]*\?>\s*)?{_COMMENTS}<dbs(\s[^>]*)?"
_ROOT_IS_DBS = rf"{_ROOT}(/>\s*{_COMMENTS}\z|>(?s:.*)</dbs\s*>\s*{_COMMENTS}\z)"


def record_schema(fields: list[str], with_styurls: bool = False) -> T.StructType:
    cols = [T.StructField(f, T.StringType()) for f in fields]
    if with_styurls:
        cols.append(T.StructField(
            "styurls", T.StructType([T.StructField("styurl", T.ArrayType(T.StringType()))])))
    return T.StructType(cols)


def envelope_schema(fields: list[str], with_styurls: bool = False) -> T.StructType:
    return T.StructType([
        T.StructField("db", T.ArrayType(record_schema(fields, with_styurls))),
        T.StructField("_corrupt_record", T.StringType()),
    ])


def parse_envelope(body: Column, fields: list[str],
                   with_styurls: bool = False) -> Column:
    """Parse a ``<dbs>`` body into ``struct<db: array<struct>, _corrupt_record>``."""
    return F.from_xml(body, envelope_schema(fields, with_styurls),
                      {"mode": "PERMISSIVE",
                       "columnNameOfCorruptRecord": "_corrupt_record"})


def well_formed_dbs(body: Column, parsed: Column) -> Column:
    """True when the body parsed cleanly and its only root element is ``<dbs>``."""
    # The parser stops after the first root, so a second one has to be looked for.  Bodies
    # that name the root once, nearly all, need no closer look.
    def once(tag: str) -> Column:
        return F.octet_length(body) - F.octet_length(F.replace(body, F.lit(tag), F.lit(""))) <= len(tag)

    markup = F.regexp_replace(body, r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>", "")
    single = F.when(once("<dbs") & once("</dbs"), True).otherwise(
        F.regexp_count(markup, F.lit(r"</dbs\s*>|<dbs(\s[^>]*)?/>")) == 1)
    return (body.isNotNull()
            & parsed["_corrupt_record"].isNull()
            & body.rlike(_ROOT_IS_DBS)
            & single)


def fetch_status(http_status: Column, body: Column, parsed: Column) -> Column:
    """Why a landed response cannot be used, or null when the page is good.

    By first match: ``http_error`` (status is not 200), ``no_body``,
    ``malformed`` (not well-formed XML or root is not ``<dbs>``).
    """
    return (F.when(http_status != 200, F.lit("http_error"))
            .when(body.isNull(), F.lit("no_body"))
            .when(~well_formed_dbs(body, parsed), F.lit("malformed")))


def scan_xml_records(spark: SparkSession, path: str, schema: T.StructType, record: str = "db",
                     date_format: str = "yyyy.MM.dd") -> DataFrame:
    """One row per ``record`` element of XML files, of any size.

    Text is read up to each record's end tag, at which Spark can also divide a file, so
    one large file is parsed by many tasks.  Records must not be nested, and no comment
    or CDATA section may hold their end tag.
    """
    parts = spark.read.option("lineSep", f"</{record}>").text(path)
    found = parts.select(F.regexp_extract("value", rf"(?s)<{record}[\s>].*", 0).alias("body")).where("body != ''")
    return found.select(F.from_xml(
        F.concat("body", F.lit(f"</{record}>")), schema,
        {"dateFormat": date_format, "ignoreSurroundingSpaces": "false"}).alias("r")).select("r.*")


def explode_records(df: DataFrame, column: str = "db",
                    position: str | None = None) -> DataFrame:
    """One row per struct in the array column; none for null or empty arrays."""
    others = [c for c in df.columns if c != column]
    if position:
        return df.select(*others, F.posexplode(column).alias(position, column))
    return df.select(*others, F.explode(column).alias(column))
