"""Corpus operators against direct computation on random texts, and the corpus pipeline as a whole.

All personal data, secrets and texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from cloudbill.llm import mixing, personal_data, quality_rules, secret_scan, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def test_addresses_and_cards_equal_patterns():
    rng = random.Random(11)
    parts = [*"0123456789.- ", "4111111111111111", "5500 0000 0000 0004", "10.0.0.1", "256.1.1.1", ".255", "a"]
    seen = Counter()
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 30)))
        found = personal_data.find_personal_data(text)
        address = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(part) <= 255 for part in m[0].split("."))]
        cards = [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(digits)]
        assert [(a, b) for kind, a, b in found if kind == "ip"] == address, text
        assert [(a, b) for kind, a, b in found if kind == "card"] == cards, text
        seen.update(ip=len(address), card=len(cards))
    assert min(seen["ip"], seen["card"]) > 100


def test_secrets_equal_patterns(spark):
    rng = random.Random(12)
    parts = ["password", "token=abcdefgh", "Token", "api_key", "apikey", '"', "'", " ", ":", "=", "abcdefgh", "x/+", "AKIA", "AKIAABCD12345678", "ABCD1234", "0123456789abcdef", "0123456789abcdef" * 2, "f", "é", "\n", "𝄞"]
    texts = {i: "".join(rng.choices(parts, k=rng.randint(1, 25))) for i in range(1500)}
    rules = {
        "assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 8),
        "access": (r"(AKIA[A-Z0-9]+)", 1, 16), "hex": (r"([0-9a-f]+)", 1, 32)}
    found = secret_scan.find_secrets(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    seen = Counter()
    for r in found:
        for kind, (pattern, part, least) in rules.items():
            want = [m.span() for m in re.finditer(pattern, texts[r.doc_id], re.ASCII) if len(m[part]) >= least]
            assert [(s.start, s.end) for s in r.secrets if s.kind == kind] == want, texts[r.doc_id]
            seen[kind] += len(want)
    assert min(seen[kind] for kind in rules) > 20


def test_text_counts_equal_direct_counts(spark):
    rng = random.Random(13)
    parts = ["a", "b", "cé", "#*", "$", " ", " ", "\n", "\t", "a b\n"]
    texts = {i: "".join(rng.choices(parts, k=rng.randint(0, 60))) for i in range(800)}
    for r in quality_rules.text_counts(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect():
        text = texts[r.doc_id]
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + i for k, window in enumerate(zip(words, words[1:], words[2:])) if windows[window] > 1 for i in range(3)}
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(n - 1 for n in lines.values()), len(repeated)), repr(text)


def test_every_source_comes_near_its_target(spark):
    rng = random.Random(14)
    rows = [(i, " ".join("x" * rng.randint(5, 60)), source) for i, source in enumerate(rng.choices(["a", "b", "c", "d", None], [50, 10, 20, 4, 16], k=1500))]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source = {i: s for i, _, s in rows}
    taken, target = Counter(), {}
    for r in mixed:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in mixed))
    assert all(abs(taken[s] - target[s]) <= 2 * 60 for s in target), (taken, target)


def test_shards_receive_keys_by_weight(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'kept' AS _key")
    placed = sharding.add_shard(docs, (1.0, 2.0, 5.0))
    assert placed.columns == ["doc_id", "_key", "shard"]
    shares = {r.shard: r["count"] / 20_000 for r in placed.groupBy("shard").count().collect()}
    assert shares == pytest.approx({0: 1 / 8, 1: 2 / 8, 2: 5 / 8}, abs=0.02)


def test_the_corpus_pipeline(spark, tmp_path):
    """Texts without letters, near copies and benchmark passages go; clean documents, whatever their other columns are called, reach a shard."""
    rng = random.Random(15)
    words = {"en": "the of and with that house river stone".split(), "de": "der die und mit das haus fluss stein".split()}
    rows = []
    for i in range(240):
        lang = ("en", "de")[i % 2]
        rows.append((i, " ".join(rng.choice(words[lang]) + str(rng.randint(0, 99)) * (k % 3 == 0) for k in range(60)), lang, f"s{i % 3}"))
    passage = " ".join(f"question{k}" for k in range(40))
    rows += [(900, "1234 5678", "en", "s0"), (901, rows[5][1] + " more", "de", "s1"), (902, passage + " the end", "en", "s2"), (903, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, _taken string, _copies string"
    spark.createDataFrame([(*row, "x", "y") for row in rows], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = docs
    gone = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        before = {r.doc_id for r in kept.collect()}
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        gone.append(before - {r.doc_id for r in kept.collect()})
    assert gone == [{900, 903}, {901}, {902}]
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "shard"]
    found = result.collect()
    assert {r.doc_id for r in found} <= set(range(240)) and all(r._taken == "x" for r in found)
    assert len({r.doc_id for r in found}) > 150
