"""Rearranged texts against plain string slicing, and exact round trips."""

from __future__ import annotations

import hashlib
import random

from cloudbill.llm.fill_in_middle import CHUNK, ChunkMemory, chunks, fill_in_middle, rearrange, restore, restore_texts


def expected(text: str, doc_id: int | None) -> tuple:
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    parts = (text[b:], text[:a]) if h[3] % 100 < 20 else (text[:a], text[b:])
    form, marks = ("spm", ("<S>", "<P>")) if h[3] % 100 < 20 else ("psm", ("<P>", "<S>"))
    return n, form, a, b - a, f"{marks[0]}{parts[0]}{marks[1]}{parts[1]}<M>{text[a:b]}"


def texts() -> dict[int, str]:
    rng = random.Random(8)
    alphabet = "ab <>PSM\né日𝄞"
    made = ["", "<", "<P", "<P>", "a<S>b", "x" * 5000 + "<M>", "é" * 3000, "".join(rng.choices(alphabet, k=200_000)).replace(">", "")]
    made += ["".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(150)]
    shared = "".join(rng.choices("abcdef é", k=20_000))
    made += ["".join(rng.choices(alphabet[:4], k=rng.randint(0, 3000))) + shared for _ in range(20)]
    return dict(enumerate(made))


def test_texts_equal_plain_slicing_and_come_back(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows.items()] + [(None, "no id", "clash"), (7000, None, "clash")], "doc_id long, text string, form string")
    found = restore_texts(fill_in_middle(docs)).collect()
    rows |= {None: "no id", 7000: ""}
    assert len(found) == len(rows)
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output.decode()) == expected(rows[r.doc_id], r.doc_id)
        assert r.restored.decode() == rows[r.doc_id]
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_markers_across_chunk_borders_are_seen():
    """Whatever the borders are, a marker anywhere keeps a text plain, and its absence doesn't."""
    rng = random.Random(2)
    crossed = 0
    for _ in range(3000):
        text = bytes(rng.choices(b"abcdefgh", k=3 * CHUNK))
        borders = [len(part) for part in chunks(text)][:-1]
        if not borders:
            continue
        at = borders[0] - rng.randint(0, 2)
        marked = text[:at] + b"<S>" + text[at:]
        first = len(chunks(marked)[0])
        crossed += at < first < at + 3
        assert rearrange(marked, 5, 9, "psm", ChunkMemory())[1] == "plain"
        assert rearrange(text, 5, 9, "psm", ChunkMemory())[1] == "psm"
    assert crossed


def test_shared_passages_share_chunks():
    rng = random.Random(4)
    shared = bytes(rng.choices(b"abcdefgh ", k=40 * CHUNK))
    one, other = chunks(b"one start " + shared), chunks(b"quite another " + shared)
    assert len(set(one) & set(other)) >= len(one) - 1 > 10


def test_empty_table_and_cut_at_the_ends(spark):
    assert restore_texts(fill_in_middle(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
    for first, second in ((0, 0), (3, 3), (0, 3)):
        made = rearrange("aé𝄞".encode(), first, second, "spm", ChunkMemory())
        assert restore(made[4], "spm") == "aé𝄞".encode()
