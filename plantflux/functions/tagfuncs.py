"""Tag name helpers: trimming, blank tests, server paths, wildcards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_tag(col) -> Column:
    """Strip leading and trailing spaces and tabs (``trim`` alone keeps tabs)."""
    return F.regexp_replace(_c(col), r"^[ \t]+|[ \t]+$", "")


def strip_all(col) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.regexp_replace(_c(col), r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def is_blank(col) -> Column:
    """NULL, empty or only white space."""
    return _c(col).isNull() | (F.regexp_replace(_c(col), r"\s", "") == "")


def not_blank(col) -> Column:
    return ~is_blank(col)


def remove_backslashes(col) -> Column:
    """Tracker sheets carry stray backslashes in tag names."""
    return F.regexp_replace(_c(col), r"\\", "")


_PATH_RE = r"^\\\\([^\\]*)\\(.*)$"


def path_server(col) -> Column:
    """Server of a ``\\\\server\\tag`` or ``//server/tag`` path, else NULL."""
    p = F.translate(trim_tag(col), "/", "\\")
    return F.when(p.rlike(_PATH_RE), trim_tag(F.regexp_extract(p, _PATH_RE, 1)))


def path_tag(col) -> Column:
    """Tag part of a server path, or the trimmed text itself when it is a bare tag."""
    p = F.translate(trim_tag(col), "/", "\\")
    return F.when(p.rlike(_PATH_RE), trim_tag(F.regexp_extract(p, _PATH_RE, 2))).otherwise(trim_tag(col))


def tag_leaf(col) -> Column:
    """The part after the last ``\\`` or ``/`` (all of it when there is none)."""
    return F.regexp_extract(_c(col), r"([^\\/]*)$", 1)


def qualify_tag(server, tag) -> Column:
    """``\\\\server\\tag``, NULL when the server is NULL."""
    return F.when(_c(server).isNotNull(), F.concat(F.lit("\\\\"), _c(server), F.lit("\\"), _c(tag)))


def wildcard_regex(pattern: str) -> str:
    """Java regex for a tag wildcard: ``*`` any run, ``?`` one character, the rest literal."""
    out = ["(?is)^"]
    literal = []
    for ch in pattern:
        if ch in "*?":
            if literal:
                out.append("\\Q" + "".join(literal).replace("\\E", "\\E\\\\E\\Q") + "\\E")
                literal = []
            out.append(".*" if ch == "*" else ".")
        else:
            literal.append(ch)
    if literal:
        out.append("\\Q" + "".join(literal).replace("\\E", "\\E\\\\E\\Q") + "\\E")
    out.append("$")
    return "".join(out)
