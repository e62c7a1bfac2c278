"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudbill.llm import work as w
from cloudbill.sql import query

#: Weights dealt to the sources in name order, again and again.
WEIGHTS = (5.0, 2.0, 1.0)
#: How often a source may be used in full.
REPEATS = 3


def source_targets(sources: DataFrame, weights: Sequence[float], repeats: int, share: float) -> DataFrame:
    """Words to take from each source.

    ``sources`` has one row per source: ``source``, ``source_size``.  The
    budget, ``share`` of all words, is dealt by weight; a source stops at
    ``repeats`` times its size, and what it can't take is dealt again among
    the others.  The result is the level at which the sources, each filled in
    proportion to its weight up to its limit, hold the budget together: the
    highest of the levels found by taking the first sources as full.
    """
    deal = f"element_at(array({', '.join(f'{float(x)!r}D' for x in weights)}), CAST(pmod(row_number() OVER (ORDER BY source NULLS LAST) - 1, {len(weights)}) + 1 AS INT))"
    # windows over one row per source, in the order in which sources reach their limits
    return query(
        f"""
        WITH weighted AS (SELECT source, source_size, {deal} AS weight FROM {{s}}),
        ranked AS (
          SELECT source, source_size, weight, {share!r}D * sum(source_size) OVER () AS budget,
                 coalesce(sum({repeats}D * source_size) OVER (ORDER BY {repeats}D * source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0D) AS below,
                 sum(weight) OVER (ORDER BY {repeats}D * source_size / weight, source ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rest
          FROM weighted),
        level AS (SELECT max((budget - below) / rest) AS level FROM ranked)
        SELECT source, source_size, least({repeats}D * source_size, level * weight) AS target
        FROM ranked CROSS JOIN level""",
        s=sources,
    )


def even_fraction(df: DataFrame, column: str, pieces: int = 50) -> str:
    """SQL text that maps a number column to a fraction of 1, in the same order and with rows spread evenly.

    The fraction rises by the same amount between any two neighbouring
    quantiles, in a straight line.
    """
    places = ", ".join(f"{i / pieces!r}D" for i in range(pieces + 1))
    bounds = df.selectExpr(f"percentile_approx({column}, array({places}), 1000)").first()[0] or []
    spans = [(low, high - low) for low, high in zip(bounds, bounds[1:]) if high > low]
    if not spans:
        return "0D"
    listed = ", ".join(f"struct({low!r}D AS low, {width!r}D AS width)" for low, width in spans)
    return f"aggregate(array({listed}), 0D, (sum, s) -> sum + least(greatest(({column} - s.low) / s.width, 0D), 1D)) / {len(spans)}"


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS, share: float = 1.0, seed: int = 20240503) -> DataFrame:
    """How often a mix of the sources takes each document; one row per row of ``docs`` (``doc_id``, ``text``, ``source``).

    Each source queues its documents in a shuffled order that depends on
    doc_id and ``seed`` alone, up to ``repeats`` times over.  A document's
    virtual finish time is the number of its source's words queued up to its
    end, divided by the source's target.  All queue entries are then ordered
    by finish time, and the mix takes them until the budget is used up.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``,
    ``copies`` (times taken) and ``taken`` (words taken).  Null texts have no
    words; documents without words cost nothing and keep one copy.  A null source is a source of its own.  Repeated
    rows share one decision; rows without a doc_id count as part of their
    source but are never taken.
    """
    work = w.WorkTables(docs.sparkSession, "mixing")
    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("source").cast("string").alias("source")).selectExpr(
        "doc_id", "source", f"coalesce(CAST(regexp_count(text, '{w.WORD}') AS BIGINT), 0L) AS size", f"xxhash64(doc_id, {seed}L) AS place")
    sized = work.keep("sized", words)
    sources = work.keep("targets", source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats, share))
    queued = w.running_total(sized, ["source"], w.hash_fraction("place"), ["place"], "size", "queued")
    entries = work.keep("entries", query(
        f"""SELECT doc_id, size, turn, place, (turn * source_size + queued + size) / target AS finish
            FROM (SELECT q.*, t.source_size, t.target, explode(sequence(0, {repeats - 1})) AS turn FROM {{q}} q JOIN {{t}} t ON q.source <=> t.source)
            WHERE target > 0 AND size > 0""", q=queued, t=sources))
    # time 1 is when every source has reached its target, and with it the mix its budget
    lined_up = w.running_total(entries, [], even_fraction(entries, "finish"), ["finish", "place", "turn"], "size", "mixed")
    budget = sources.agg(F.sum("target").alias("budget"))
    taken = query("SELECT doc_id, bit_count(bit_or(shiftleft(1, turn))) AS copies FROM {e} CROSS JOIN {b} WHERE mixed + size / 2 <= budget GROUP BY doc_id", e=lined_up, b=budget)
    return query(
        """SELECT s.doc_id, s.size, t.source_size, t.target, CAST(if(s.size = 0, 1, coalesce(k.copies, 0)) AS INT) AS copies, s.size * coalesce(k.copies, 0) AS taken
           FROM {s} s JOIN {t} t ON s.source <=> t.source LEFT JOIN {k} k ON s.doc_id = k.doc_id""",
        s=sized, t=sources, k=taken)


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents, sources weighing 5, 2, 1 and so on in name order, to as many words as there are."""
    return mix_sources(w.documents(spark, sf_dir))
