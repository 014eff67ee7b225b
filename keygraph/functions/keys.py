"""Slash-separated keys of a hierarchical key store, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operations of a change log, compared exactly (case and spaces matter).
VALID_OPS = ("put", "delete")


def valid_op(op: Column) -> Column:
    """True for exactly 'put' or 'delete'; null ops are invalid."""
    return F.coalesce(op.isin(*VALID_OPS), F.lit(False))


def valid_key(path: Column) -> Column:
    """A key starts with '/', has no empty segment and no trailing '/'."""
    return F.coalesce(path.startswith("/") & ~path.contains("//") & ~path.endswith("/"), F.lit(False))


def split_key(path: Column) -> tuple[Column, Column]:
    """``(parent, name)``: text before the last '/', or '/' when that is empty, and after it."""
    name = F.substring_index(path, "/", -1)
    before = F.substring(path, F.lit(1), F.length(path) - F.length(name) - 1)
    parent = F.when(before == "", F.lit("/")).otherwise(before)
    return parent, name


def join_key(parent: Column, name: Column) -> Column:
    """Inverse of :func:`split_key`: no doubled '/' after the root."""
    return F.when(parent == "/", F.concat(F.lit("/"), name)).otherwise(F.concat(parent, F.lit("/"), name))


def within_scope(path: Column, prefix: str) -> Column:
    """The key is ``prefix`` itself or lies below it (``prefix + '/'``); all keys lie below '/'."""
    if prefix == "/":
        return path.startswith("/")
    return (path == prefix) | path.startswith(prefix + "/")


def relative_key(path: Column, prefix: str) -> Column:
    """The key as a client rooted at ``prefix`` sees it; '/' for the prefix itself."""
    if prefix == "/":
        return path
    rest = F.substring(path, len(prefix) + 1, 1 << 30)
    return F.when(rest == "", F.lit("/")).otherwise(rest)
