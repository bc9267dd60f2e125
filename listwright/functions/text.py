"""Column helpers for address text.

Every helper returns a `Column` built from built-in functions, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from listwright.functions import rules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Text with Unicode white space removed from both ends (like str.strip)."""
    return F.btrim(_col(c).cast("string"), F.lit(rules.WHITESPACE))


def normalize_address(c: Column | str) -> Column:
    """Lower-cased, stripped address: the key most jobs compare on."""
    return F.lower(strip_ws(c))


def is_empty_address(a: Column | str) -> Column:
    """True for a normalized address that is null, '' or the text 'nan'."""
    a = _col(a)
    return a.isNull() | a.isin(*rules.EMPTY_ADDRESSES)


def email_domain(c: Column | str) -> Column:
    """Second '@'-separated token: 'a@b@c' gives 'b', 'a@' gives '', 'abc' null."""
    return F.get(F.split(_col(c), "@"), 1)


def local_part(c: Column | str) -> Column:
    """Text before the first '@', or the whole text when there is none."""
    return F.substring_index(_col(c), "@", 1)


def after_at(c: Column | str) -> Column:
    """Text after the first '@' (the domain of a well-formed address)."""
    return F.substring_index(_col(c), "@", -1)


def matches_email_format(c: Column | str) -> Column:
    """True when the text has the accepted address shape; null text gives False."""
    return F.coalesce(_col(c).rlike(rules.EMAIL_PATTERN_JVM), F.lit(False))


def email_length(c: Column | str) -> Column:
    """Characters in the raw address; a missing one counts as 3 ('nan')."""
    return F.coalesce(F.length(_col(c)), F.lit(3)).cast("int")


def feature_domain(c: Column | str) -> Column:
    """Domain used as a model feature: second token, 'unknown' when absent."""
    return F.coalesce(email_domain(c), F.lit("unknown"))


def safe_file_name(c: Column | str) -> Column:
    """Keep letters, digits, space, '-', '_'; strip spaces; spaces become '_'."""
    kept = F.regexp_replace(_col(c), r"[^\p{L}\p{N} _-]", "")
    return F.translate(F.btrim(kept, F.lit(" ")), " ", "_")


def safe_sheet_name(c: Column | str) -> Column:
    """First 31 characters, then only letters, digits, space, '-', '_'."""
    cut = F.substring(_col(c), 1, rules.SHEET_NAME_MAX)
    return F.regexp_replace(cut, r"[^\p{L}\p{N} _-]", "")


def digits_only(c: Column | str) -> Column:
    """The decimal digits of a text, in order."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def dns_name(c: Column | str) -> Column:
    """DNS owner name compared case-insensitively, without one trailing dot."""
    return F.regexp_replace(F.lower(strip_ws(c)), r"\.$", "")


def retention_rate(final: Column | str, original: Column | str) -> Column:
    """final / original * 100 to one decimal, ties to even; null when empty."""
    ratio = F.try_divide(_col(final).cast("double"), _col(original).cast("double"))
    return F.bround(ratio * F.lit(100.0), 1)


def yes_no(flag: Column) -> Column:
    """'yes' for a true flag, 'no' for false or null."""
    return F.when(F.coalesce(flag, F.lit(False)), F.lit("yes")).otherwise(F.lit("no"))
