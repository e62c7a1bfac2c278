"""Numbering the rows of groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sql import names, query


def numbered(df: DataFrame, groups: list[str], order: list[str], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... within each group, as ``row_number`` would.

    ``order`` has SQL ORDER BY terms (``x ASC NULLS LAST``) that tell all rows
    of a group apart.  Rows are dealt to partitions by ranges of group and
    order and stored; each range is numbered on its own and then moved up by
    the rows of its group in earlier ranges.  No task sorts a whole group.
    """
    keys = [F.col(c) for c in groups]
    for term in order:
        value, direction = term.removesuffix(" NULLS LAST").rsplit(" ", 1)
        keys.append(F.expr(value).asc_nulls_last() if direction == "ASC" else F.expr(value).desc_nulls_last())
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *keys)
    ranged = ranged.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    same = " AND ".join(f"r.{names([c])} <=> o.{names([c])}" for c in groups)
    return query(
        f"""
        WITH counts AS (SELECT {names(groups)}, _range, count(*) AS n FROM {{ranged}} GROUP BY {names(groups)}, _range),
        offsets AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY {names(groups)} ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM counts),
        placed AS (SELECT *, row_number() OVER (PARTITION BY {names(groups)}, _range ORDER BY {', '.join(order)}) AS _place FROM {{ranged}})
        SELECT r.* EXCEPT (_range, _place), CAST(r._place + o.before AS INT) AS {names([name])}
        FROM placed r JOIN offsets o ON r._range = o._range AND {same}
        """,
        ranged=ranged,
    )
