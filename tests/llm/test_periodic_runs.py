"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import random

import pytest

from cloudbill.llm.periodic_runs import collapse, find_periodic_runs, find_runs


def all_runs(words, repeats=4, least=6):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if length >= max(least, repeats * period):
                found.setdefault((start, length), period)  # the smallest period of this stretch comes first
            at += 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def texts():
    rng = random.Random(3)
    for _ in range(3000):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 60))]
        if words and rng.random() < 0.6:
            start, period = rng.randrange(len(words)), rng.randint(1, 8)
            for i in range(start, min(len(words), start + rng.randint(1, 50))):
                words[i] = words[start + (i - start) % period]
        yield words


def test_runs_equal_exhaustive_search():
    found = [(find_runs(words), all_runs(words)) for words in texts()]
    assert all(one == other for one, other in found)
    assert sum(len(other) for _, other in found) > 1000


def test_other_limits():
    assert all(find_runs(words, 3, 9) == all_runs(words, 3, 9) for words in texts())


def test_collapse_keeps_first_periods():
    words = "x a b a b a b a b y".split()
    assert find_runs(words) == [(1, 8, 2)]
    assert collapse(words, find_runs(words)) == ["x", "a", "b", "y"]


@pytest.mark.parametrize("words", [["a"] * 60_000, list("abcdefgh") * 8_000])
def test_very_long_runs(words):
    (run,) = find_runs(words)
    assert run[:2] == (0, len(words))


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \t\n", "x"), (4, "la  la\nla la la la end", "x"), (4, "la  la\nla la la la end", "x"), (None, "A a A a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {(r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in find_periodic_runs(docs).collect()}
    assert found == {(1, 0, (), ""), (2, 0, (), ""), (3, 0, (), ""), (4, 7, ((0, 6, 1),), "la end"), (None, 4, (), "A a A a")}
    assert find_periodic_runs(docs.limit(0)).collect() == []
