import datetime as dt

from pyspark.sql import functions as F

from marquee.functions.csvline import csv_fields, csv_line
from marquee.functions.dates import dotted_date, horizon
from marquee.functions.text import normal_title_text, split_cast, split_cast_clean


def java_split_model(s):
    """Model of the compact rule: delete spaces and 등, then split dropping trailing empty tokens."""
    if s is None:
        return None
    c = s.replace(" ", "").replace("등", "")
    parts = c.split(",")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and c != "":
        return []
    return parts


# Made-up cast lists for the test, with odd spacing and punctuation.
CAST_CASES = ["김가, 이나 등", "김등수, Ann Lee", "a,b,,", "a,,b", "", " ", "등", ",", "a,a",
              "a,\tb", None, ",,a", "등,", " , 등 ,"]


def _one(spark, expr, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_split_cast_matches_java_rule(spark):
    got = _one(spark, split_cast(F.col("s")), CAST_CASES)
    assert got == [java_split_model(s) for s in CAST_CASES]


def clean_model(s):
    if s is None:
        return None
    toks = [t.strip() for t in s.split(",")]
    last = toks[-1]
    if last == "등":
        last = ""
    elif last.endswith("등") and len(last) > 1 and last[-2].isspace():
        last = last[:-1].strip()
    toks[-1] = last
    return [t for t in toks if t != ""]


def test_split_cast_clean(spark):
    cases = CAST_CASES + ["Ann Lee, 김등수 등", "x　등", "가,나 등,", "  등  "]
    got = _one(spark, split_cast_clean(F.col("s")), cases)
    assert got == [clean_model(s) for s in cases]
    assert got[0] == ["김가", "이나"]


def test_csv_fields_rfc4180(spark):
    lines = ['1,"종이 등대, 겨울",뮤지컬,,x', '2,"The ""Blue"" Hour, Live",a', 'a,', '""', ",,"]
    got = _one(spark, csv_fields(F.col("s")), lines)
    assert got[0] == ["1", "종이 등대, 겨울", "뮤지컬", None, "x"]
    assert got[1] == ["2", 'The "Blue" Hour, Live', "a"]
    assert got[2] == ["a", None]
    assert got[3] == [None]
    assert got[4] == [None, None, None]


def test_csv_line_round_trip(spark):
    df = spark.createDataFrame([("a,b", 'q"x', None, "plain")], "a string, b string, c string, d string")
    line = df.select(csv_line(*[F.col(c) for c in df.columns]).alias("l"))
    back = line.select(csv_fields(F.col("l"))).first()[0]
    assert back == ["a,b", 'q"x', None, "plain"]


def test_dates(spark):
    got = _one(spark, dotted_date(F.col("s")), ["2023.03.30", "2023-03-30", "2023.02.30", None])
    assert got == [dt.date(2023, 3, 30), None, None, None]
    assert horizon(dt.date(2023, 11, 30)) == dt.date(2024, 2, 29)
    assert horizon(dt.date(1997, 1, 31)) == dt.date(1997, 4, 30)


def test_normal_title():
    assert normal_title_text("Salt & Paper: Live!") == "saltpaperlive"
    assert normal_title_text("ＡＢＣ [10주년]") == "abc10주년"
