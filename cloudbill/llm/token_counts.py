"""Token counts of the sections of a document, from one encoding of the whole document."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudbill.llm import work as w
from cloudbill.llm.encoding import encoder, tokenizer_path

#: Start and end of each section, in characters, in order and without overlap.
Sections = Callable[[str], list[tuple[int, int]]]


def lines(text: str) -> list[tuple[int, int]]:
    """Each line with its line break."""
    ends = np.flatnonzero(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) == 10) + 1
    cuts = [0, *ends.tolist()]
    if cuts[-1] < len(text) or len(cuts) == 1:
        cuts.append(len(text))
    return list(zip(cuts[:-1], cuts[1:]))


def token_spans(text: str, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end character of each token, given its length in bytes.

    A token that begins or ends inside a character counts as touching it.
    """
    lead = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
    upto = np.concatenate(([0], np.cumsum(lead)))  # characters begun before each byte
    ends = np.cumsum(lengths)
    starts = ends - lengths
    return upto[np.minimum(starts + 1, len(lead))] - 1, upto[ends]


def allocate(starts: np.ndarray, ends: np.ndarray, sections: np.ndarray) -> np.ndarray:
    """Tokens of each section: a token goes to the section that holds most of its characters.

    Equal parts go to the earlier section.  Tokens outside all sections go to
    none.  ``sections`` is an n by 2 array of starts and ends.
    """
    low, high = sections[:, 0], sections[:, 1]
    first = np.searchsorted(high, starts, side="right")  # first section that ends after the token's start
    last = np.searchsorted(low, ends, side="left") - 1  # last section that begins before its end
    owner = np.where(first == last, first, -1)
    for token in np.flatnonzero(first < last):
        inside = np.arange(first[token], last[token] + 1)
        owner[token] = inside[np.argmax(np.minimum(high[inside], ends[token]) - np.maximum(low[inside], starts[token]))]
    return np.bincount(owner[owner >= 0], minlength=len(sections))


def _count(path: str, sections: Sections):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(path)
        lengths = coder.byte_lengths()
        for batch in batches:
            ids, places, spans, tokens = [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                found = np.array(sections(text) if text else [(0, 0)], np.int64).reshape(-1, 2)
                ids.extend([doc_id] * len(found))
                places.append(np.arange(len(found)))
                spans.append(found)
                tokens.append(allocate(*token_spans(text, lengths[coder.encode(text)]), found) if text else np.zeros(1, np.int64))
            if ids:
                starts, ends = np.concatenate(spans).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), *(pa.array(np.ascontiguousarray(x, np.int64)) for x in (np.concatenate(places), starts, ends, np.concatenate(tokens)))],
                    ["doc_id", "section", "start", "end", "n_tokens"])

    return count


def count_section_tokens(docs: DataFrame, tokenizer: str | None = None, sections: Sections = lines) -> DataFrame:
    """Count the tokens of every section of every row of ``docs`` (``doc_id``, ``text``).

    Each text is encoded whole, so tokens are those that a model would see,
    and each token is then given to one section: the one that holds most of
    its characters, the earlier one if two hold as many.  The sections of a
    text that together cover it therefore add up to the text's token count.

    Returns ``doc_id``, ``section`` (0, 1, ...), ``start`` and ``end`` (code
    points) and ``n_tokens``.  A null or empty text has one empty section.
    Repeated rows give repeated results.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_count(tokenizer_path(tokenizer), sections), "doc_id bigint, section bigint, start bigint, end bigint, n_tokens bigint")


def document_section_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens of every line of all documents."""
    return count_section_tokens(w.documents(spark, sf_dir))
