"""Path rules: split and class label derived from an image's location.

Rules are ordered ``(substring, value)`` pairs checked case-sensitively
anywhere in the path; the first match wins and a fallback covers the rest,
including a NULL path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder tokens of the corpus layout: split folders, then class folders
# (FAKE is checked first, so a path naming both classes is FAKE).
SPLIT_RULES = (("/train/", "train"),)
SPLIT_FALLBACK = "test"
LABEL_RULES = (("/FAKE/", 1), ("/REAL/", 0))
LABEL_FALLBACK = -1
CLASS_NAMES = {1: "FAKE", 0: "REAL"}


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rule_column(path: str | Column, rules: Sequence[tuple[str, object]],
                fallback: object) -> Column:
    """First rule whose token occurs in ``path``; ``fallback`` otherwise."""
    p = _as_col(path)
    expr = None
    for token, value in rules:
        cond = F.coalesce(p.contains(token), F.lit(False))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return F.lit(fallback) if expr is None else expr.otherwise(F.lit(fallback))


def split_from_path(path: str | Column, rules=SPLIT_RULES,
                    fallback: str = SPLIT_FALLBACK) -> Column:
    return rule_column(path, rules, fallback)


def label_from_path(path: str | Column, rules=LABEL_RULES,
                    fallback: int = LABEL_FALLBACK) -> Column:
    return rule_column(path, rules, fallback).cast("int")


def class_name(label: str | Column) -> Column:
    lab = _as_col(label)
    return F.when(lab == 1, F.lit(CLASS_NAMES[1])).when(lab == 0, F.lit(CLASS_NAMES[0]))


def parent_folder(path: str | Column) -> Column:
    """Everything before the last '/'."""
    p = _as_col(path)
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)


def file_name(path: str | Column) -> Column:
    """Everything after the last '/'."""
    p = _as_col(path)
    return F.regexp_extract(p, r"([^/]*)$", 1)


def decode_uri(uri: str | Column) -> Column:
    """Strict percent-decoding of a URI path ('+' stays '+'); malformed escapes are kept as they are."""
    u = _as_col(uri)
    return F.coalesce(F.try_url_decode(F.replace(u, F.lit("+"), F.lit("%2B"))), u)


def strip_file_scheme(uri: str | Column) -> Column:
    """``file:///a/b`` and ``file:/a/b`` both become ``/a/b``."""
    u = _as_col(uri)
    return F.regexp_replace(u, r"^file:(//)?", "")


def relocate(path: str | Column, from_root: str, to_root: str) -> Column:
    """Swap the leading ``from_root`` of a path for ``to_root``.

    Used to report files staged under a mirror folder by their canonical
    storage URIs; paths outside ``from_root`` are returned unchanged.
    """
    p = _as_col(path)
    n = len(from_root)
    return F.when(F.startswith(p, F.lit(from_root)),
                  F.concat(F.lit(to_root), F.substring(p, n + 1, 1 << 30))).otherwise(p)
