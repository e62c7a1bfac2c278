"""Benchmark passages in documents, found by Wu-Manber multi-pattern search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudbill.llm import work as w
from cloudbill.sql import query

#: Consecutive words of a benchmark item that count as a passage of it.
WINDOW = 13
#: A document is contaminated when hit words are at least 1 in so many.
ONE_IN = 20
#: Benchmark text searched for in one pass, in bytes; a larger benchmark takes several passes.  Search tables take about 150 times as much memory.
PASS_BYTES = 2_000_000
#: Bytes in a block of the shift table.
BLOCK = 6

#: Words are ASCII letters and digits and everything beyond ASCII; all else becomes a blank.
_CLEAN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_CLEAN).split()


class PassageSearch:
    """Finds all occurrences of many passages at once.

    Passages are grouped by length so that a few short ones don't shorten
    everyone's steps.  In a group, all passages are compared by their first
    ``m`` bytes, ``m`` being its shortest length.  The last block of the
    text's current ``m`` bytes tells how far the search can move without
    missing anything: as far as that block lies from the end in any passage,
    and past it when no passage has the block.  Where it can't move, the
    passages that end in the block are compared byte by byte.
    """

    def __init__(self, items: Iterable[tuple[int, str | None]], window: int = WINDOW):
        passages: dict[bytes, set[int]] = defaultdict(set)
        for item, text in items:
            found = words(text)
            for start in range(max(1, len(found) - window + 1) if found else 0):
                passages[b" " + b" ".join(found[start : start + window]) + b" "].add(item)
        by_length = defaultdict(list)
        for passage in passages:
            by_length[len(passage).bit_length()].append(passage)
        self.passages, self.groups = dict(passages), [self._tables(group) for group in by_length.values()]

    @staticmethod
    def _tables(group: list[bytes]) -> tuple[int, int, dict[bytes, int], dict[bytes, list[bytes]]]:
        m = min(map(len, group))
        block = min(BLOCK, m)
        shift: dict[bytes, int] = {}
        ending = defaultdict(list)
        for passage in group:
            for end in range(block, m + 1):
                part = passage[end - block : end]
                shift[part] = min(shift.get(part, m), m - end)
            ending[passage[m - block : m]].append(passage)
        return m, block, shift, dict(ending)

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Start and passage of every occurrence in ``text``, whose words are enclosed by single blanks."""
        for m, block, shift, ending in self.groups:
            far, at, size = m - block + 1, m, len(text)
            step = shift.get
            while at <= size:
                move = step(text[at - block : at], far)
                if move:
                    at += move
                    continue
                for passage in ending[text[at - block : at]]:
                    if text.startswith(passage, at - m):
                        yield at - m, passage
                at += 1


@lru_cache(maxsize=1)
def _finder(items: tuple[tuple[int, str | None], ...], window: int) -> PassageSearch:
    """The tables of the pass at hand, built once in each worker, whatever its number of tasks."""
    return PassageSearch(items, window)


def _search(items: tuple[tuple[int, str | None], ...], window: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(items, window)
        length = {passage: passage.count(b" ") - 1 for passage in finder.passages}
        for batch in batches:
            counts, hits, found_items = [], [], []
            for text in batch.column("text"):
                found = words(text.as_py())
                counts.append(len(found))
                joined = b" " + b" ".join(found) + b" "
                ranges, named = set(), set()
                for start, passage in finder.find(joined) if found else ():
                    first = joined.count(b" ", 0, start)
                    ranges.add((first, first + length[passage]))
                    named |= finder.passages[passage]
                hits.append([{"start": a, "end": b} for a, b in _merged(ranges)])
                found_items.append(sorted(named))
            hit = pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), hit, pa.array(found_items, pa.list_(pa.int64()))], ["doc_id", "n_words", "hits", "items"])

    return search


def _merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges joined where they touch or overlap, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _merge_passes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hits = [[{"start": a, "end": b} for a, b in _merged((r["start"], r["end"]) for found in row for r in found)] for row in batch.column("hits").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(hits, batch.schema.field("hits").type.value_type) if name == "hits" else batch.column(name) for name in batch.schema.names], batch.schema.names)


_FOUND = "doc_id bigint, n_words bigint, hits array<struct<start:bigint,end:bigint>>, items array<bigint>"


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, one_in: int = ONE_IN, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Find passages of ``benchmark`` (``item_id``, ``text``) in every row of ``docs`` (``doc_id``, ``text``).

    A passage is ``window`` consecutive words of an item, or a shorter item as
    a whole.  Returns ``doc_id``, ``n_words``, ``hits`` (ranges of words
    inside passages), ``n_hit`` (words in them), ``items`` (item_ids found)
    and ``contaminated``: some word is hit, and at least one in ``one_in``.
    Null and blank texts on either side have no words and match nothing;
    items without an item_id are left out.

    The items of one pass go to every task, so their text is bounded by
    ``pass_bytes``; a benchmark beyond that is searched for in several
    passes, whose ranges are then joined for each document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("item_id IS NOT NULL AND text IS NOT NULL")
    # items are dealt to passes by hash; beyond one pass, the margin allows for uneven shares
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 if size <= pass_bytes else 1 + 2 * size // pass_bytes
    if passes == 1:
        found = docs.mapInArrow(_search(tuple(tuple(row) for row in items.orderBy("item_id", "text").collect()), window), _FOUND)
    else:
        # a row number tells repeated doc_ids apart when the passes meet again
        work = w.WorkTables(docs.sparkSession, "contamination")
        rows = work.keep("rows", docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"))
        each = None
        for turn in range(passes):
            part = tuple(tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).orderBy("item_id", "text").collect())
            one = rows.selectExpr("row AS doc_id", "text").mapInArrow(_search(part, window), _FOUND)
            each = one if each is None else each.unionByName(one)
        joined = each.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.collect_list("hits").alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        merged = joined.mapInArrow(_merge_passes, _FOUND).withColumnRenamed("doc_id", "row")
        found = merged.join(rows.select("row", "doc_id"), "row").drop("row")
    return query(
        f"""SELECT doc_id, n_words, hits, n_hit, items, n_hit > 0 AND {one_in} * n_hit >= n_words AS contaminated
            FROM (SELECT *, aggregate(hits, 0L, (n, h) -> n + h.end - h.start) AS n_hit FROM {{f}})""", f=found)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find benchmark passages in all documents."""
    found = find_contamination(w.documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.selectExpr(
        "doc_id", "n_words", "n_hit", "CAST(size(items) AS BIGINT) AS n_items", "sha2(array_join(array_sort(transform(items, i -> CAST(i AS STRING))), ','), 256) AS items_sha256", "contaminated")
