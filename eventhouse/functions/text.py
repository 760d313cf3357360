"""Normalisers used by reports: event types, brands, sessions, categories, file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed(c: Column) -> Column:
    """The text without white space at either end: spaces, tabs and line breaks."""
    return F.trim(c, F.lit(" \t\n\x0b\f\r"))


def norm_type(c: Column) -> Column:
    """Event type with outer white space removed and lower-cased: ` View` is `view`."""
    return F.lower(trimmed(c))


def norm_brand(c: Column) -> Column:
    """Brand trimmed and lower-cased; blank brands become NULL."""
    b = F.lower(trimmed(c))
    return F.when(b != "", b)


def real_session(c: Column) -> Column:
    """True for a session id that is neither NULL nor blank (all spaces)."""
    return F.coalesce(F.trim(c) != "", F.lit(False))


def top_category(code: Column) -> Column:
    """First level of a dotted category path; NULL when the path is NULL."""
    return F.split_part(code, F.lit("."), F.lit(1))


def second_category(code: Column) -> Column:
    """Second level of a dotted category path; NULL when missing."""
    part = F.split_part(code, F.lit("."), F.lit(2))
    return F.when(F.size(F.split(code, r"\.")) >= 2, part)


def table_of_file(file_name: Column) -> Column:
    """Period table a landed file feeds: its lower-cased name before the first dot."""
    return F.lower(F.substring_index(file_name, ".", 1))
