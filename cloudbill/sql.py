"""Spark SQL text over DataFrames.

Plans with many derived columns are written as SQL text: the whole
projection is parsed and analysed in one step on the JVM, instead of being
assembled from hundreds of Column objects one call at a time.  DataFrames
are passed by name and referenced in the text as ``{name}``; literal braces
are doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def query(text: str, **frames: DataFrame) -> DataFrame:
    """Run ``text`` with each ``{name}`` bound to the DataFrame passed as ``name``."""
    spark = next(iter(frames.values())).sparkSession
    return spark.sql(text, **frames)


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def names(cols) -> str:
    """Comma-separated quoted column names."""
    return ", ".join(ident(c) for c in cols)


def text_literal(value: str) -> str:
    """A SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_list(values) -> str:
    """``(v1, v2, ...)`` of string literals, for ``IN``."""
    return "(" + ", ".join(text_literal(v) for v in values) + ")"
