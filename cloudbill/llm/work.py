"""Helpers shared by the operators: written intermediate tables, runs of sorted rows, running totals."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cloudbill.session import new_run_dir

#: One run of word characters, and the white space between them, as Java and SQL patterns.
WORD = r"[^\\x20\\x09-\\x0D]+"
SPACE = r"[\\x20\\x09-\\x0D]"


class WorkTables:
    """Tables written once and read back, in a fresh folder of the cluster's shared checkpoint folder.

    Writing cuts the lineage: when an executor is lost, later steps read the
    files again instead of computing everything anew.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder = spark, new_run_dir(spark, label)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Every run of equal ``key`` values, whole, from batches sorted by that column (64-bit integers, no nulls)."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if held and keys[0] != last:
            yield pa.Table.from_batches(held)
            held = []
        for start, stop in zip(cuts[:-2], cuts[1:-1]):
            yield pa.Table.from_batches([*held, batch.slice(start, stop - start)])
            held = []
        held.append(batch.slice(cuts[-2]))
        last = keys[-1]
    if held:
        yield pa.Table.from_batches(held)


def hash_fraction(hashed: str) -> str:
    """SQL text that maps a 64-bit hash column to a fraction of 1, for ``running_total``."""
    return f"shiftrightunsigned({hashed}, 11) / 9007199254740992D"


def running_total(df: DataFrame, groups: list[str], fraction: str, order: list[str], value: str, name: str, range_rows: int = 200_000) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows are ordered by ``fraction``, SQL text for a number from 0 to 1 that
    spreads rows evenly, in steps of about ``range_rows`` rows, and within a
    step by the columns ``order``, which must tell all rows apart that matter.
    Steps are totalled first and then scanned each on its own, so a group of
    any size is spread over many tasks.  ``df`` is read three times and
    should be a stored table.
    """
    steps = -(-df.count() // range_rows) + 1
    group = F.struct(*groups) if groups else F.lit(0)
    ranged = df.select("*", group.alias("_group"), F.expr(f"CAST({steps} * ({fraction}) AS BIGINT)").alias("_step"))
    totals = ranged.groupBy("_group", "_step").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_group", "_step", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_group", "_step").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(offsets.withColumnRenamed("_group", "_of").withColumnRenamed("_step", "_at"), F.expr("_group <=> _of AND _step = _at"))
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_group", "_step", "_offset", "_of", "_at")
    )
