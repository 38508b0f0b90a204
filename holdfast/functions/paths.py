"""Column expressions for parsing '/'-separated paths. Paths are not trimmed or normalized."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def basename(path: Column) -> Column:
    """Return the last non-empty segment ('b' for both 'a/b' and 'a/b/'), or null if there is none."""
    return F.try_element_at(F.array_remove(F.split(path, "/"), ""), F.lit(-1))


def namespace(path: Column) -> Column:
    """Return the prefix before the first '/', or an empty string if there is no '/'."""
    return F.when(path.contains("/"), F.substring_index(path, "/", 1)).otherwise("")


def depth(path: Column) -> Column:
    """Count the '/' separators in the path."""
    return F.length(path) - F.length(F.replace(path, F.lit("/")))


def parent_folder(path: Column) -> Column:
    """Return the prefix up to and including the last '/', or an empty string if there is no '/'."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)))


def folder_at(path: Column, level: Column) -> Column:
    """Return the prefix up to and including the `level`-th '/', or an empty string for level 0."""
    prefix = F.call_function("substring_index", path, F.lit("/"), level)
    return F.when(level > 0, F.concat(prefix, F.lit("/"))).otherwise("")
