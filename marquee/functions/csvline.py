"""RFC 4180 field splitting of one CSV line held in a string column.

Landed CSV files arrive as one row per line.  Splitting them with a regular
expression keeps the work in the JVM and lets the loader see the exact
number of fields, which ``from_csv`` hides.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its leading comma: a quoted field (doubled quotes inside)
# or unquoted text up to the next comma.  Every match consumes a comma, so
# empty fields are never skipped; possessive quantifiers keep long fields
# off the stack.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def csv_raw_fields(line: Column) -> Column:
    """The line's fields as written (quotes still on quoted fields)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def csv_fields(line: Column) -> Column:
    """Array of field values: unquoted, exact text, empty fields as null."""
    def one(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, 2, 1 << 30), '"$', "")
        value = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(f)
        return F.when(value == "", F.lit(None).cast("string")).otherwise(value)
    return F.transform(csv_raw_fields(line), one)


def csv_quote(value: Column) -> Column:
    """One field as RFC 4180 text: quoted (inner quotes doubled) when it holds
    a comma, quote or line end; null as an empty field."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text), F.lit(""))


def csv_line(*values: Column) -> Column:
    """A CSV record line from field values."""
    return F.concat_ws(",", *[csv_quote(v) for v in values])
