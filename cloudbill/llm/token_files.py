"""Token ids of a corpus in compressed, randomly readable files.

Ids are stored in blocks of about a million, each compressed with its own
Re-Pair grammar: the most frequent pairs of neighbouring symbols are replaced
by new symbols, again and again.  A block is a row of a Parquet table, which
Spark commits as a whole, with these columns:

=============  ==================================================================
part, block    place of the block: parts in order, then blocks in order
doc_ids        documents in the block, in ascending order
ends           for each document, the number of ids in the block up to its end
first          smallest id that is a rule; smaller symbols are token ids
rules          for each rule, the two symbols it stands for (unsigned 32-bit pairs)
lengths        for each rule, how many token ids it expands to (unsigned 32-bit)
symbols        the compressed ids (unsigned, ``width`` bytes each, little-endian)
=============  ==================================================================
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudbill.llm import work as w
from cloudbill.llm.encoding import encoder, tokenizer_path
from cloudbill.sql import query

#: Id that ends each document.
END = 2
BLOCK_IDS = 1_000_000
#: A pair must occur this often to become a rule; so many new rules in each round of replacement.
LEAST_PAIRS = 8
ROUND_RULES = 8_000

BLOCK_SCHEMA = "part int, block int, doc_ids array<bigint>, ends array<bigint>, first bigint, rules binary, lengths binary, width int, symbols binary"


_HASH_BITS = 18


def _pair_hash(pairs: np.ndarray) -> np.ndarray:
    """A few bits that depend on both symbols of each pair."""
    mixed = pairs if pairs.dtype == np.uint32 else (pairs ^ pairs >> np.uint64(29)).astype(np.uint32)
    return mixed * np.uint32(0x9E3779B1) >> np.uint32(32 - _HASH_BITS)


def compress(ids: np.ndarray, first: int, least: int = LEAST_PAIRS, per_round: int = ROUND_RULES) -> tuple[np.ndarray, np.ndarray]:
    """Replace frequent pairs of ids by new symbols from ``first`` on; returns the rules and the shorter sequence.

    A round replaces the pairs that are most frequent at its start, from left
    to right where they overlap.  Rounds go on until no pair occurs ``least``
    times or the symbols no longer fit two bytes.  Only pairs with a symbol of the last round can have become
    frequent, so the others are counted again only when those are used up.
    """
    symbols, rules, recent = ids.astype(np.uint32), np.empty((0, 2), np.uint32), 0
    limit = 1 << 16 if first < 1 << 16 else 1 << 32
    while len(symbols) > 1 and (room := min(per_round, limit - first - len(rules))):
        new = symbols >= recent
        places = np.flatnonzero(new[:-1] | new[1:])
        # neighbours as one number, as short as the symbols allow: shorter ones sort faster
        narrow = limit == 1 << 16
        bits, kind = (16, np.uint32) if narrow else (32, np.uint64)
        pairs = symbols[places].astype(kind) << kind(bits) | symbols[places + 1].astype(kind)
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        counts = np.diff(np.append(starts, len(ordered)))
        often = np.flatnonzero(counts >= least)
        if not len(often):
            if not recent:
                break
            recent = 0
            continue
        recent = first + len(rules)
        chosen = ordered[starts[often[np.argsort(-counts[often], kind="stable")[:room]]]]
        # a table finds the rule of a pair by its hash; of chosen pairs with one hash, all but one wait for a later round
        table = np.full(1 << _HASH_BITS, -1, np.int32)
        table[_pair_hash(chosen[::-1])] = np.arange(len(chosen) - 1, -1, -1)
        chosen = chosen[table[_pair_hash(chosen)] == np.arange(len(chosen))]
        table[_pair_hash(chosen)] = np.arange(len(chosen))
        rule = table[_pair_hash(pairs)]
        likely = np.flatnonzero(rule >= 0)
        hit = likely[chosen[rule[likely]] == pairs[likely]]
        at, rule = places[hit], rule[hit]
        # of pairs that overlap, every other one is replaced
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
        taken = (np.arange(len(at)) - run) % 2 == 0
        symbols[at[taken]] = recent + rule[taken]
        symbols = np.delete(symbols, at[taken] + 1)
        rules = np.concatenate((rules, np.stack((chosen >> kind(bits), chosen & kind((1 << bits) - 1)), axis=1).astype(np.uint32)))
    return rules, symbols


def rule_lengths(rules: np.ndarray, first: int) -> np.ndarray:
    """How many token ids each rule stands for."""
    lengths: list[int] = []
    for pair in rules.tolist():
        lengths.append(sum(1 if s < first else lengths[s - first] for s in pair))
    return np.array(lengths, np.uint32)


def expand(symbols: np.ndarray, rules: np.ndarray, first: int) -> np.ndarray:
    """The token ids that a compressed sequence stands for."""
    texts: list[list[int]] = []
    for pair in rules.tolist():
        texts.append([i for s in pair for i in ([s] if s < first else texts[s - first])])
    sizes = np.array([1, *map(len, texts)])
    flat = np.array([0, *(i for text in texts for i in text)], np.uint32)
    begin = np.cumsum(sizes) - sizes
    which = np.where(symbols < first, 0, symbols.astype(np.int64) - first + 1)
    length = sizes[which]
    ends = np.cumsum(length)
    out = flat[np.repeat(begin[which] - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)]
    plain = symbols < first
    out[(ends - length)[plain]] = symbols[plain]
    return out


def read_document(block: dict, place: int) -> np.ndarray:
    """The ids of one document of a block, expanding only the symbols that reach into it."""
    first = block["first"]
    symbols = np.frombuffer(block["symbols"], f"<u{block['width']}").astype(np.uint32)
    lengths = np.concatenate((np.ones(1, np.int64), np.frombuffer(block["lengths"], "<u4")))
    ends = np.cumsum(lengths[np.where(symbols < first, 0, symbols.astype(np.int64) - first + 1)])
    start, end = block["ends"][place - 1] if place else 0, block["ends"][place]
    low, high = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, end, side="left") + 1
    before = int(ends[low - 1]) if low else 0
    found = expand(symbols[low:high], np.frombuffer(block["rules"], "<u4").reshape(-1, 2), first)
    return found[start - before : end - before]


def _encode_blocks(path: str, end: int, block_ids: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(path)
        first = max(coder.tokenizer.get_vocab_size(with_added_tokens=True), end + 1)
        part, block = TaskContext.get().partitionId(), 0
        docs: list[int | None] = []
        held: list[np.ndarray] = []
        size = 0

        def packed() -> pa.RecordBatch:
            rules, symbols = compress(np.concatenate(held), first)
            width = 2 if first + len(rules) <= 1 << 16 else 4
            row = {
                "part": part, "block": block, "doc_ids": docs, "ends": np.cumsum([len(x) for x in held]).tolist(), "first": first,
                "rules": rules.astype("<u4").tobytes(), "lengths": rule_lengths(rules, first).astype("<u4").tobytes(),
                "width": width, "symbols": symbols.astype(f"<u{width}").tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("first", pa.int64()),
                ("rules", pa.binary()), ("lengths", pa.binary()), ("width", pa.int32()), ("symbols", pa.binary())]))

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                docs.append(doc_id)
                held.append(np.append(coder.encode(text.as_py() or ""), np.uint32(end)))
                size += len(held[-1])
                if size >= block_ids:
                    yield packed()
                    docs, held, size, block = [], [], 0, block + 1
        if docs:
            yield packed()

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end: int = END, block_ids: int = BLOCK_IDS) -> None:
    """Encode every row of ``docs`` (``doc_id``, ``text``) and write the ids to ``path`` in ascending doc_id order.

    Each document is followed by the id ``end``; a null text is empty.  Rows
    without a doc_id come first, repeated rows stand side by side.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_encode_blocks(tokenizer_path(tokenizer), end, block_ids), BLOCK_SCHEMA).write.parquet(path)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            ids = expand(np.frombuffer(block["symbols"], f"<u{block['width']}").astype(np.uint32), np.frombuffer(block["rules"], "<u4").reshape(-1, 2), block["first"])
            ends = np.array(block["ends"])
            starts = np.concatenate(([0], ends[:-1]))
            data = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block["doc_ids"], pa.int64()), pa.array(starts + block["offset"]), pa.array(ends - starts), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def describe_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: each document's place in the corpus, number of ids and their checksum.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers).
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # offsets of parts, then of the blocks in each part: one narrow row per part and per block
    offsets = query(
        """
        WITH sizes AS (SELECT part, block, element_at(ends, -1) AS n FROM {b}),
        parts AS (SELECT part, coalesce(sum(n) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n
                  FROM (SELECT part, sum(n) AS n FROM sizes GROUP BY part))
        SELECT s.part, s.block, p.n + coalesce(sum(s.n) OVER (PARTITION BY s.part ORDER BY s.block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offset
        FROM sizes s JOIN parts p ON s.part = p.part""", b=blocks)
    return blocks.join(offsets, ["part", "block"]).mapInArrow(_read_blocks, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def store_document_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents to compressed files and describe them as read back."""
    path = f"{w.WorkTables(spark, 'token-files').folder}/ids"
    write_token_files(w.documents(spark, sf_dir), path, tokenizer)
    return describe_token_files(spark, path)
