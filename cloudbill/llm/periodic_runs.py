"""Stretches of text that repeat one piece over and over, found exactly in near-linear time.

A run is a stretch of words with a period: each word equals the one ``period``
places further on, and no neighbouring word continues this.  Suffixes of the
text are united into classes in descending order of their longest common
prefix, as Kruskal's algorithm unites nodes, and each class keeps its
positions sorted.  When two classes meet, positions that become neighbours
share exactly the current prefix.  If this prefix is several times their
distance, the earlier one starts a run with that distance as its period,
unless the run begins further left.  A smaller period would have put another
position of the class between the two, so every run turns up exactly once.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run repeats its period at least so often and has at least so many words.
REPEATS = 4
LEAST_WORDS = 6


def _suffix_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of the 1, 2, 4, ... words from each position on, until all differ; one entry of -1 stands for the end of the text."""
    ranks, length = [np.append(codes, -1)], 1
    while True:
        last = ranks[-1]
        after = np.full(len(codes), -1)
        after[: max(0, len(codes) - length)] = last[length:-1]
        distinct, rank = np.unique(last[:-1] * (len(codes) + 2) + after + 1, return_inverse=True)
        ranks.append(np.append(rank, -1))
        if len(distinct) == len(codes):
            return ranks
        length *= 2


def _common_prefixes(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, and the common prefix of each suffix and the next."""
    order = np.argsort(ranks[-1][:-1])
    left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(len(order) - 1, np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        step = (ranks[level][left] == ranks[level][right]).astype(np.int64) << level
        common += step
        left += step
        right += step
    return order, common


def find_runs(words: list, repeats: int = REPEATS, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of ``repeats`` periods and ``least`` words or more, by start, then period."""
    if len(words) < max(repeats, least, 2):
        return []
    names: dict = {}
    codes = np.array([names.setdefault(word, len(names)) for word in words])
    order, common = _common_prefixes(_suffix_ranks(codes))
    # a run's start and the place one period later share all of the run but one period
    shortest = min(max(least, repeats * q) - q for q in range(1, least + 1))
    edges = np.flatnonzero(common >= shortest)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    classes: dict[int, list[int]] = {}
    parent: dict[int, int] = {}

    def root(place: int) -> int:
        while (up := parent.setdefault(place, place)) != place:
            parent[place] = place = parent[up]
        return place

    found = []
    for edge, shared in zip(edges.tolist(), common[edges].tolist()):
        large, small = root(edge), root(edge + 1)
        many, few = (classes.pop(place, None) or [int(order[place])] for place in (large, small))
        if len(many) < len(few):
            many, few = few, many
        joined = set(few)
        for position in few:
            insort(many, position)
        for position in few:
            at = bisect_left(many, position)
            for k in (at - 1, at):
                if k < 0 or k + 1 == len(many) or many[k] in joined and many[k + 1] in joined:
                    continue
                start, period = many[k], many[k + 1] - many[k]
                length = period + shared
                if length >= max(least, repeats * period) and (start == 0 or codes[start - 1] != codes[start + period - 1]):
                    found.append((start, length, period))
        parent[small] = large
        classes[large] = many
    return sorted(set(found), key=lambda run: (run[0], run[2]))


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` with only the first period of each run left, unless another run drops that too."""
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period : start + length] = True
    return [words[i] for i in np.flatnonzero(~dropped)] if runs else words


def _runs_in_texts(repeats: int, least: int):
    runs_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, kept = [], [], []
            for text in batch.column("text"):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                runs = find_runs(words, repeats, least)
                sizes.append(len(words))
                found.append([{"start": a, "length": n, "period": q} for a, n, q in runs])
                kept.append(b" ".join(collapse(words, runs)).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, runs_type), pa.array(kept, pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return search


def find_periodic_runs(docs: DataFrame, repeats: int = REPEATS, least: int = LEAST_WORDS) -> DataFrame:
    """Find the runs in every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``n_words``, ``runs`` (first word from 0, number of
    words and smallest period of each, by start, then period) and
    ``collapsed``: the text with only the first period of each run, its words
    separated by single blanks.  Words are told apart by case; white space is
    ASCII only.  Null and blank texts have no words and no runs.  Repeated
    rows get equal results.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_runs_in_texts(repeats, least), "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
