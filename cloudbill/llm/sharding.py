"""Weighted rendezvous hashing of documents over shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudbill.llm import work as w

SHARDS = 40
#: Bytes a shard file needs for each record besides its text.
RECORD_BYTES = 16


def shard_of(key: str, weights: Sequence[float]) -> str:
    """SQL text for the shard of ``key``, a bigint column or expression: the shard whose own hash of the key scores highest.

    A shard's score depends on the key, the shard and its weight alone, so a
    further shard takes over only the keys that it wins and moves no others.
    Shards receive keys in proportion to their weights.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    table = ", ".join(f"named_struct('shard', {i}, 'weight', {float(x)!r}D)" for i, x in enumerate(weights))
    uniform = f"((shiftrightunsigned(xxhash64({key}, s.shard), 11) + 0.5D) / 9007199254740992D)"
    return f"array_max(transform(array({table}), s -> named_struct('score', s.weight / -ln({uniform}), 'shard', s.shard))).shard"


def add_shard(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """``docs`` with the column ``shard``, which replaces one of that name; rows stay where they are.

    Rows without a doc_id share the shard of key -1.
    """
    return docs.withColumn("shard", F.expr(shard_of("coalesce(CAST(doc_id AS BIGINT), -1L)", weights)))


def assign_shards(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """Give every row of ``docs`` (``doc_id``, ``text``) a shard and a place in it.

    Returns ``doc_id``, ``size`` (bytes of the UTF-8 text plus a fixed record
    overhead), ``text_crc32``, ``law`` (``key``: doc_id and the shards decide),
    ``shard``, ``slot`` (0, 1, 2, ... within the shard) and ``grown_shard``
    (the shard if one more of average weight were added).  A null text counts
    as empty.  Repeated rows meet in one shard, in slots of their own; rows
    without a doc_id share the shard of key -1.
    """
    work = w.WorkTables(docs.sparkSession, "sharding")
    grown = [*weights, sum(weights) / len(weights)]
    key = "coalesce(doc_id, -1)"
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).selectExpr(
        "doc_id", f"coalesce(octet_length(text), 0) + {RECORD_BYTES}L AS size", "crc32(CAST(coalesce(text, '') AS BINARY)) AS text_crc32", "'key' AS law",
        f"{shard_of(key, weights)} AS shard", f"{shard_of(key, grown)} AS grown_shard", f"xxhash64({key}) AS place", "1L AS one")
    placed = w.running_total(work.keep("sized", sized), ["shard"], w.hash_fraction("place"), ["place"], "one", "slot")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spread all documents over 40 equal shards."""
    return assign_shards(w.documents(spark, sf_dir))
