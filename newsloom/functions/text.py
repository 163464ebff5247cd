"""Column expressions for strings and URLs, all JVM-side built-ins.

Java regex flags used here: ``(?U)`` makes ``\\s`` and ``\\w`` Unicode-aware,
``(?s)`` lets ``.`` match line ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ustrip(c: Column) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` only strips spaces)."""
    return F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+", ""), r"(?U)\s+$", "")


def has_content(c: Column) -> Column:
    """Whether ``c`` holds anything but Unicode white space; a NULL does not."""
    return F.coalesce(c.rlike(r"(?U)\S"), F.lit(False))


def collapse_ws(c: Column) -> Column:
    """Collapse every run of Unicode white space to one space, then strip."""
    return ustrip(F.regexp_replace(c, r"(?U)\s+", " "))


def norm_title(c: Column) -> Column:
    """Lower-cased title with white space collapsed and stripped."""
    return collapse_ws(F.lower(c))


def host_of(url: Column) -> Column:
    """Lower-cased text between ``://`` and the next ``/``; NULL without ``://``."""
    after = F.substring_index(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), "/", 1)
    return F.when(F.instr(url, "://") > 0, F.lower(after))


def url_path(url: Column) -> Column:
    """Lower-cased URL path after the host, without query or fragment."""
    path = F.regexp_extract(url, r"(?s)^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    return F.lower(path)


def contains_any(c: Column, needles: list[str]) -> Column:
    cond = F.lit(False)
    for n in needles:
        cond = cond | c.contains(n)
    return cond


def starts_any(c: Column, prefixes: list[str]) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | c.startswith(p)
    return cond
