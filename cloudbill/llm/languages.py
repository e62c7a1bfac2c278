"""Language identification by rank-order n-gram profiles.

The most frequent letter n-grams of a document, in order of frequency, are
compared with those of each language.  Every n-gram adds the difference of
its two ranks, and one that a language's profile lacks adds the largest
difference there is; the language with the smallest sum wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudbill.llm import work as w
from cloudbill.sql import query

#: N-grams in a profile.
PROFILE = 400
UNKNOWN = "und"
_BITS = np.uint64(21)  # of one code point


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 1- to 3-grams of a text's lower-case words, and how often each occurs.

    Words are runs of letters with a blank on either side; no n-gram reaches
    from one word into the next.  Code points are packed into one integer.
    """
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    # a first blank, and one for each run of other characters after a word
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[0] = True
    codes = np.where(letter, codes, 32)[kept].astype(np.uint64)
    two = codes[:-1] << _BITS | codes[1:]
    three = (two[:-1] << _BITS | codes[2:])[codes[1:-1] != 32]
    grams = np.sort(np.concatenate((codes[codes != 32], two, three)))
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    return grams[first], np.diff(np.append(first, len(grams)))


def _most_frequent(grams: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    return grams[np.argsort(-counts, kind="stable")[:n]]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the n-gram counts of each language, one set of rows for every few million n-grams read."""

    def totals() -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            n = np.bincount(where, np.concatenate([c for _, c in parts])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    held, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            counted = ngram_counts(text.as_py())
            held[lang].append(counted)
            size += len(counted[0])
            if size > 4_000_000:
                yield from totals()
                held, size = defaultdict(list), 0
    yield from totals()


def learn_profiles(labelled: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of every language of ``labelled`` (``text``, ``lang``), most frequent first.

    Counts cover all rows.  What reaches the driver is bounded by the number
    of languages times ``size``.
    """
    counts = labelled.select("text", "lang").mapInArrow(_count_by_language, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top = query(
        f"SELECT lang, gram, place FROM (SELECT lang, gram, row_number() OVER (PARTITION BY lang ORDER BY n DESC, gram) AS place FROM {{c}}) WHERE place <= {size}", c=counts)
    found = defaultdict(list)
    for row in top.orderBy("lang", "place").toLocalIterator():
        found[row.lang].append(row.gram)
    return {lang: np.array(grams, np.uint64) for lang, grams in found.items()}


def _predict(profiles: dict[str, np.ndarray], size: int):
    langs = sorted(profiles)
    known = np.unique(np.concatenate([*profiles.values(), np.array([2**63], np.uint64)]))
    ranks = np.full((len(langs), len(known)), size, np.int32)
    for row, lang in zip(ranks, langs):
        row[np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def one(text: str | None) -> tuple[str, float]:
        grams = _most_frequent(*ngram_counts(text), size)
        if not len(grams) or not langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(known, grams)
        apart = np.where(known[at] == grams, np.abs(ranks[:, at] - np.arange(len(grams), dtype=np.int32)), size).sum(axis=1)
        best = int(apart.argmin())
        return langs[best], 1.0 - float(apart[best]) / (size * len(grams))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = [one(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([lang for lang, _ in named], pa.string()), pa.array([score for _, score in named], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return predict


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE) -> DataFrame:
    """Name the language of each row of ``docs`` (``doc_id``, ``text``) from the text alone.

    Returns ``doc_id``, ``lang_pred`` and ``score``: 1 when the text's n-grams
    rank as in the language's profile, 0 when the profile has none of them.
    Texts that are null, empty or without letters are ``und`` with score 0,
    and so is every text when no profile was learned.  Equal distances go to
    the first language in name order.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_predict(profiles, size), "doc_id bigint, lang_pred string, score double")


def labelled_part(docs: DataFrame) -> DataFrame:
    """The rows to learn from: those with a language, without the quarter that is held out."""
    return docs.where("lang IS NOT NULL AND doc_id IS NOT NULL AND crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 4 <> 2")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Name the language of all documents, having learned from three quarters of them."""
    docs = w.documents(spark, sf_dir)
    named = identify_languages(docs, learn_profiles(labelled_part(docs)))
    return named.selectExpr("doc_id", "coalesce(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 4 = 2, false) AS held_out", "lang_pred", "score")
