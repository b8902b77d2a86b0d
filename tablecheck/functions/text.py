"""Column expressions for parsing, matching and normalizing strings."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number and date formats for string columns. Spark's casts alone are much more permissive.
_NUMBER_PATTERN = r" *[+-]?[0-9]+(?:\.[0-9]+)? *"
_AMOUNT_PATTERN = r" *[+-]?0*[0-9]{1,18}(?:\.[0-9]+)? *"
# Failed casts throw costly exceptions inside Spark, so the regex leaves only February 29 for the cast to validate.
_DATE_PATTERN = r"[0-9]{4}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9])|(?:0[13-9]|1[0-2])-30|(?:0[13578]|1[02])-31)"

_QUOTES_AND_ESCAPES = re.compile(r"\\Q.*?\\E|\\[^Q]", re.DOTALL)


def is_full_match(text: Column, pattern: str) -> Column:
    """Return true if the Java regex ``pattern`` matches the entire string, including any newlines."""
    # Terminate any open \Q quote or trailing comment, which would otherwise consume the end anchor.
    if r"\Q" in _QUOTES_AND_ESCAPES.sub("", pattern):
        pattern += r"\E"
    if "#" in pattern:
        pattern += "(?x)\n"
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    """Return true if the string is empty or contains only spaces. Tabs and newlines do not count as blank."""
    return F.trim(text) == ""


def readable_number(text: Column) -> Column:
    """Parse a plain decimal string as a double, returning null for any other input."""
    return F.when(is_full_match(text, _NUMBER_PATTERN), text.try_cast("double"))


def parse_amount(text: Column) -> Column:
    """Parse a plain number of magnitude below 10^18 as a two-place decimal, rounding half away from zero."""
    return F.when(is_full_match(text, _AMOUNT_PATTERN), text.try_cast("decimal(38,2)"))


def readable_date(text: Column) -> Column:
    """Parse a valid YYYY-MM-DD date, returning null for any other input."""
    return F.when(is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def to_format_mask(text: Column) -> Column:
    """Replace ASCII uppercase letters with ``A``, lowercase letters with ``a`` and digits with ``9``."""
    alphanumerics = string.ascii_uppercase + string.ascii_lowercase + string.digits
    return F.translate(text, alphanumerics, "A" * 26 + "a" * 26 + "9" * 10)


def normal_key(text: Column) -> Column:
    """Normalize a key by keeping only ASCII letters and digits and converting to uppercase."""
    return F.upper(F.regexp_replace(text, "[^A-Za-z0-9]+", ""))


def tidy_code(text: Column) -> Column:
    """Trim whitespace and uppercase ASCII letters, returning null if the result is empty."""
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    return F.when(
        trimmed != "",
        F.translate(trimmed, string.ascii_lowercase, string.ascii_uppercase),
    )
