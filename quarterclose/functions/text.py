"""String helpers for trimming, filtering and sanitizing names."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = "0123456789"

# Every code point with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that represent missing values in CSV and XLSX files.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

MAX_SHEET_NAME_LENGTH = 31


def trim_whitespace(text: Column) -> Column:
    """Trim all Unicode whitespace from both ends; Spark's ``trim`` leaves tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def trimmed_or_null(text: Column) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return F.nullif(trim_whitespace(text), F.lit(""))


def contains_only_chars(text: Column, allowed_chars: str) -> Column:
    """Check whether the text contains only the allowed characters."""
    return F.btrim(text, F.lit(allowed_chars)) == ""


def keep_only_chars(text: Column, allowed_chars: str) -> Column:
    """Remove all but the allowed characters. Most values are already clean and skip the expensive regex."""
    pattern = f"[^{re.escape(allowed_chars)}]"
    return F.when(contains_only_chars(text, allowed_chars), text).otherwise(
        F.regexp_replace(text, pattern, "")
    )


def build_in_predicate(column_name: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate, avoiding the several JVM calls per value that ``Column.isin`` makes."""
    literals = ["'" + re.sub(r"(['\\{])", r"\\\1", value) + "'" for value in values]
    return f"{column_name} IN ({', '.join(literals)})" if literals else "false"


def sheet_name(label: Column) -> Column:
    """Sanitize a label for use as a worksheet name."""
    sanitized = F.regexp_replace(label, r"[:\\/?*\[\]]", "_")
    return F.when(
        label != "", F.substring(sanitized, 1, MAX_SHEET_NAME_LENGTH)
    ).otherwise("NAN")


def path_segment(label: Column) -> Column:
    """Convert an arbitrary label to a short, unique file or directory name.

    Uppercase alphanumeric labels, such as ``1T2024``, are unchanged. All others, including null, get a
    readable slug and a digest, so they cannot collide even on a case-insensitive file system.
    """
    slug = F.coalesce(
        F.substring(F.regexp_replace(label, "[^A-Za-z0-9]+", "-"), 1, 48), F.lit("null")
    )
    digest = F.substring(F.sha2(label, 256), 1, 24)
    return F.when(label.rlike(r"^[A-Z0-9]{1,48}\z"), label).otherwise(
        F.concat(slug, F.lit("-"), F.coalesce(digest, F.lit("label")))
    )
