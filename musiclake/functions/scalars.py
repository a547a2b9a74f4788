"""Column expressions used by the layer builds.

Every function here but `cell_text` returns a JVM-side Spark expression, so it
stays inside whole-stage code generation and is safe with ANSI mode on: malformed input
gives null instead of raising.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A decimal number, optionally signed, with an optional exponent.
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_EDGE_SPACE = r"^\s+|\s+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_YMD = r"^([0-9]{4})(-([0-9]{2})(-([0-9]{2}))?)?\z"

# Smallest and largest doubles that still truncate into a 32-bit integer.
_INT_LOW = -2147483649.0
_INT_HIGH = 2147483648.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Read integer text leniently.

    White space around the text is ignored. Text that reads as a finite decimal
    or exponent number becomes that number truncated toward zero when it fits a
    32-bit integer; anything else (junk, NaN, overflow, empty) becomes null.
    """
    text = F.regexp_replace(_col(c), _EDGE_SPACE, "")
    number = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when((number > F.lit(_INT_LOW)) & (number < F.lit(_INT_HIGH)), number.cast("int"))


def iso_date(c: Column | str) -> Column:
    """Date of `yyyy-MM-dd` text; null for any other text or an impossible date."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_release_date(c: Column | str) -> Column:
    """Parse a release date given as `M/d/yyyy`, `yyyy`, `yyyy-MM` or `yyyy-MM-dd`.

    A missing month or day reads as 1. The whole text must match one of the
    forms; impossible dates and year 0 give null.
    """
    c = _col(c)
    is_mdy = c.rlike(_MDY)
    is_ymd = c.rlike(_YMD)
    year = F.when(is_mdy, F.regexp_extract(c, _MDY, 3)).when(is_ymd, F.regexp_extract(c, _YMD, 1))
    month = F.when(is_mdy, F.regexp_extract(c, _MDY, 1)).when(
        is_ymd, F.coalesce(F.nullif(F.regexp_extract(c, _YMD, 3), F.lit("")), F.lit("1"))
    )
    day = F.when(is_mdy, F.regexp_extract(c, _MDY, 2)).when(
        is_ymd, F.coalesce(F.nullif(F.regexp_extract(c, _YMD, 5), F.lit("")), F.lit("1"))
    )
    parsed = F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-M-d")
    return F.when(year.try_cast("int") > 0, parsed)


def split_genres(c: Column | str) -> Column:
    """Split comma-joined genres at every comma without trimming; '' gives ['']."""
    return F.split(_col(c), ",", -1)


def json_url(c: Column | str) -> Column:
    """The `spotify` entry of a JSON object held as text (double or single quotes).

    A bare URL, other text or null gives null.
    """
    return F.get_json_object(_col(c), "$.spotify")


def strip_leading_space(c: Column | str) -> Column:
    """Remove leading white space, keeping trailing white space and case."""
    return F.regexp_replace(_col(c), r"^\s+", "")


def is_nan_or_null(c: Column | str) -> Column:
    c = _col(c)
    return c.isNull() | F.isnan(c)


def md5_order_key(*parts: Column | str) -> Column:
    """md5 hex of the parts joined by ':' — a repeatable pseudo-random order."""
    return F.md5(F.concat_ws(":", *[_col(p) for p in parts]))


def unix_seconds(c: Column | str) -> Column:
    """Seconds since the epoch of a timestamp, independent of the session time zone."""
    return F.unix_micros(_col(c)) / F.lit(1_000_000)


# HTML entities decoded in chart cells; '&amp;' goes last so that an escaped
# entity such as '&amp;lt;' decodes only once.
HTML_ENTITIES = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&#x27;", "'"),
    ("&apos;", "'"),
    ("&nbsp;", " "),
    ("&amp;", "&"),
]


def html_text(c: Column | str) -> Column:
    """Visible text of an HTML fragment: tags removed, entities decoded, edges trimmed."""
    text = F.regexp_replace(_col(c), r"<[^>]*>", "")
    for entity, char in HTML_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.regexp_replace(text, _EDGE_SPACE, "")


@F.pandas_udf(StringType())
def _decoded(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: html.unescape(text).replace("\xa0", " "), na_action="ignore")


def cell_text(c: Column | str) -> Column:
    """Visible text of an HTML table cell, with every named or numbered entity decoded once."""
    text = F.regexp_replace(_col(c), r"<[^>]*>", "")
    return F.regexp_replace(_decoded(text), _EDGE_SPACE, "")
