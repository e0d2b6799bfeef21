"""Text Column expressions: cast-list splitting and title normal forms.

All of these are built-in Spark expressions (JVM side, inside whole-stage
code generation) except ``normalise_title``, which needs Unicode NFKC and is
an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.shipping import by_value

by_value(__name__)

# White space as Unicode defines it, plus the ASCII information separators
# (U+001C..U+001F) that Python also treats as white space.
WS = r"[\s\x{1C}-\x{1F}]"
_TRIM_WS = rf"(?U)^{WS}+|{WS}+$"

# The word that closes an abbreviated cast list ("et al.").
ET_AL = "등"


# Every Unicode white-space character, for character-set trimming.
WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(
    chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")


def _outer_ws(c: Column) -> Column:
    """Whether a text starts or ends with white space, or is empty."""
    return F.lit(WS_CHARS).contains(F.substring(c, 1, 1)) | F.lit(WS_CHARS).contains(F.substring(c, -1, 1))


def trim_ws(c: Column) -> Column:
    """Trim any Unicode white space from both ends (a character-set trim)."""
    # A character-set trim walks the whole text, so only texts that need it get one.
    return F.when(_outer_ws(c), F.btrim(c, F.lit(WS_CHARS))).otherwise(c)


def blank_to_null(c: Column) -> Column:
    """Trimmed text, or null when nothing is left."""
    return F.when(_outer_ws(c), F.nullif(F.btrim(c, F.lit(WS_CHARS)), F.lit(""))).otherwise(c)


def split_cast(cast: Column) -> Column:
    """Split a cast list with the compact rule (names as stored by the serving tables).

    Every U+0020 space and every ``등`` is deleted, trailing commas are
    dropped, and the rest is split on commas.  When nothing is left before
    the trailing commas are dropped the result is ``['']`` (one empty name);
    when only commas were left it is ``[]``.  Inner empty tokens and
    repeated names are kept; null stays null.
    """
    c = F.translate(cast, " " + ET_AL, "")
    t = F.regexp_replace(c, r",+\z", "")
    return (F.when(c.isNull(), F.lit(None).cast("array<string>"))
            .when(c == "", F.array(F.lit("")))
            .when(t == "", F.array().cast("array<string>"))
            .otherwise(F.split(t, ",")))


def split_cast_clean(cast: Column) -> Column:
    """Split a cast list keeping names intact.

    Tokens are split on commas and trimmed of any white space; the last
    token loses a final stand-alone ``등`` (alone or after white space) and is
    trimmed again; empty tokens are dropped.  Spaces and ``등`` inside names
    are kept.  Null gives null.
    """
    toks = F.transform(F.split(cast, ","), lambda x: trim_ws(x))
    n = F.size(toks)
    last_fixed = F.transform(
        toks,
        lambda x, i: F.when(
            i == n - 1,
            trim_ws(F.regexp_replace(x, rf"(?U)(^|{WS}){ET_AL}$", "")),
        ).otherwise(x),
    )
    return F.filter(last_fixed, lambda x: x != "")


# Characters removed from titles before comparing them.
TITLE_PUNCTUATION = ".,'\"-()[]&·:!"
_TITLE_DROP = re.compile(r"\s|[" + re.escape(TITLE_PUNCTUATION) + "]")


def normal_title_text(s: str | None) -> str | None:
    """NFKC, lower case, white space and title punctuation removed."""
    if s is None:
        return None
    return _TITLE_DROP.sub("", unicodedata.normalize("NFKC", s).lower())


@F.pandas_udf(T.StringType())
def _normal_title_udf(s: pd.Series) -> pd.Series:
    return s.map(normal_title_text, na_action="ignore")


def normalise_title(c: Column) -> Column:
    """Normal form of a show title, used to find duplicates and links."""
    return _normal_title_udf(c)


def nfkc_lower_text(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFKC", s).lower()


@F.pandas_udf(T.StringType())
def _nfkc_lower_udf(s: pd.Series) -> pd.Series:
    return s.map(nfkc_lower_text, na_action="ignore")


def nfkc_lower(c: Column) -> Column:
    """Unicode NFKC normal form in lower case."""
    return _nfkc_lower_udf(c)
