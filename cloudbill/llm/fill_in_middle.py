"""Rearranging texts so that a model learns to fill in a missing middle.

A text is cut in two places, given in characters.  UTF-8 text has no index of
its characters, so it is first divided into chunks where a rolling hash of the
last bytes says so.  Such borders depend on the content alone: a passage that
many documents share falls into the same chunks everywhere.  What is known of
a chunk (its number of characters, and whether it holds or could complete a
marker) is worked out once for each worker and found again by its bytes.
Adding up the chunks' counts leads to the chunk that holds a cut; only that one
is read character by character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudbill.llm import work as w
from cloudbill.sql import query

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKERS = (PREFIX, SUFFIX, MIDDLE)
#: Bytes that decide on a border, and the average size of a chunk in bytes.
WINDOW = 8
CHUNK = 1024
#: Chunks that a worker remembers before it starts afresh.
REMEMBERED = 50_000

_FACTORS = np.array([pow(0x01000193, k, 2**32) for k in range(1, WINDOW + 1)], np.uint32)


class Summary(NamedTuple):
    """What is known of a chunk: characters that begin in it, whether it holds a marker, and its first and last two bytes."""

    characters: int
    marked: bool
    head: bytes
    tail: bytes


def chunks(text: bytes) -> list[bytes]:
    """``text`` in pieces that end where the hash of the last ``WINDOW`` bytes is divisible by ``CHUNK``."""
    if len(text) <= WINDOW:
        return [text] if text else []
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    rolling = np.zeros(len(data) - WINDOW + 1, np.uint32)
    for k, factor in enumerate(_FACTORS):
        rolling += data[k : k + len(rolling)] * factor
    rolling ^= rolling >> np.uint32(15)
    borders = [0, *(np.flatnonzero(rolling[:-1] % CHUNK == 0) + WINDOW).tolist(), len(text)]
    return [text[a:b] for a, b in zip(borders, borders[1:])]


def _characters(part: bytes) -> int:
    """Characters that begin in ``part``: all bytes but those that continue one."""
    return len(part) - int(np.count_nonzero(np.frombuffer(part, np.int8) < -64))


class ChunkMemory(dict):
    """Summaries of chunks by their content."""

    def __missing__(self, chunk: bytes) -> Summary:
        if len(self) >= REMEMBERED:
            self.clear()
        self[chunk] = found = Summary(_characters(chunk), any(mark in chunk for mark in MARKERS), chunk[:2], chunk[-2:])
        return found


def _holds_marker(known: list[Summary]) -> bool:
    """Whether a marker lies in a chunk or across the border of two, or of several very short ones."""
    carried = b""
    for summary in known:
        if summary.marked or any(mark in carried + summary.head for mark in MARKERS):
            return True
        carried = (carried + summary.tail)[-2:] if len(summary.tail) < 2 else summary.tail
    return False


def _byte_place(parts: list[bytes], ends: np.ndarray, sizes: np.ndarray, cut: int) -> int:
    """The byte at which character ``cut`` begins; ``ends`` and ``sizes`` are the chunks' running characters and bytes."""
    at = int(np.searchsorted(ends, cut, side="right"))
    if at == len(parts):
        return int(sizes[-1]) if len(sizes) else 0
    begins = np.flatnonzero(np.frombuffer(parts[at], np.int8) >= -64)
    before = int(ends[at - 1]) if at else 0
    return int(sizes[at - 1] if at else 0) + int(begins[cut - before])


def rearrange(text: bytes, first: int, second: int, form: str, memory: ChunkMemory) -> tuple[int, str, int | None, int | None, bytes]:
    """Characters of the text, the form used, characters before and between the cuts, and the rearranged text.

    ``first`` and ``second`` are taken modulo the number of characters plus
    one.  ``form`` is ``plain``, ``psm`` (prefix, suffix, middle) or ``spm``;
    empty texts and those that hold a marker always stay plain.
    """
    parts = chunks(text)
    known = [memory[part] for part in parts]
    ends = np.cumsum([summary.characters for summary in known])
    n = int(ends[-1]) if len(ends) else 0
    if not n or form == "plain" or _holds_marker(known):
        return n, "plain", None, None, text
    low, high = sorted((first % (n + 1), second % (n + 1)))
    sizes = np.cumsum([len(part) for part in parts])
    a, b = (_byte_place(parts, ends, sizes, cut) for cut in (low, high))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    made = PREFIX + prefix + SUFFIX + suffix if form == "psm" else SUFFIX + suffix + PREFIX + prefix
    return n, form, low, high - low, made + MIDDLE + middle


def restore(made: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given, from its output and form alone."""
    if form == "plain":
        return made
    rest, middle = made.split(MIDDLE)
    if form == "psm":
        prefix, suffix = rest.removeprefix(PREFIX).split(SUFFIX)
    else:
        suffix, prefix = rest.removeprefix(SUFFIX).split(PREFIX)
    return prefix + middle + suffix


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    memory = ChunkMemory()
    for batch in batches:
        rows = [
            rearrange((text.as_py() or "").encode("utf-8", "surrogatepass"), first, second, form, memory)
            for text, first, second, form in zip(batch.column("text"), *(batch.column(name).to_pylist() for name in ("first", "second", "form")))
        ]
        n, form, before, between, made = zip(*rows) if rows else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(before, pa.int64()), pa.array(between, pa.int64()), pa.array(made, pa.binary())],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [restore(made.as_py(), form.as_py()) for made, form in zip(batch.column("output"), batch.column("form"))]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "restored"])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``n`` (characters of the text), ``form`` (``plain``,
    ``psm`` or ``spm``), ``prefix_chars`` and ``middle_chars`` (null in plain
    texts) and ``output``, the new text.  Cuts and form follow from ``seed``
    and doc_id alone, so that a repeated run gives the same texts and repeated
    rows are cut alike; rows without a doc_id are cut as if it were empty.  A
    null text is empty.  Texts that are empty or hold a marker stay plain.
    """
    drawn = query(
        f"""SELECT doc_id, text, h[0] AS first, h[1] AS second,
                   CASE WHEN h[2] % 100 >= {100 - plain_percent} THEN 'plain' WHEN h[3] % 100 < {suffix_first_percent} THEN 'spm' ELSE 'psm' END AS form
            FROM (SELECT doc_id, text, transform(sequence(0, 3), i -> CAST(conv(substring(digest, 8 * i + 1, 8), 16, 10) AS BIGINT)) AS h
                  FROM (SELECT CAST(doc_id AS BIGINT) AS doc_id, CAST(text AS STRING) AS text, sha2('{seed}:' || coalesce(CAST(doc_id AS STRING), ''), 256) AS digest FROM {{d}}))""",
        d=docs)
    made = drawn.mapInArrow(_rearranged, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary")
    return made.withColumn("output", F.col("output").cast("string"))


def restore_texts(made: DataFrame) -> DataFrame:
    """Add ``restored``, the original text of each row of ``made`` (``output``, ``form``; other columns are kept)."""
    return made.withColumn("output", F.col("output").cast("binary")).mapInArrow(
        _restored, ", ".join([f"`{f.name}` {'binary' if f.name == 'output' else f.dataType.simpleString()}" for f in made.schema] + ["restored binary"])
    )


def rearrange_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rearrange all documents and rebuild their texts; returns the cuts and checksums of both."""
    return restore_texts(fill_in_middle(w.documents(spark, sf_dir))).selectExpr(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "sha2(output, 256) AS output_sha256", "sha2(restored, 256) AS restored_sha256")
