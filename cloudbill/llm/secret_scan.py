"""Secrets in texts, found by regular expressions behind a trigram index."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudbill.llm import work as w
from cloudbill.sql import query, text_literal


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``part`` has ``least`` characters or more."""

    kind: str
    pattern: str
    part: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

#: Documents whose postings are intersected together.
POSTING_ROWS = 10_000


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match contains in full.

    Only text that a match can't do without counts: literal runs, alternatives
    and repeats from once on.  An empty set among the results means that the
    pattern has no mandatory trigram.
    """
    parser = re._parser  # the standard library's own reading of the pattern

    def either(ways: list[frozenset[str]]) -> list[frozenset[str]]:
        return [frozenset()] if frozenset() in ways else list(dict.fromkeys(ways))

    def needs(items) -> list[frozenset[str]]:
        parts, run = [], ""
        for kind, value in [*items, (None, None)]:
            if kind is parser.LITERAL:
                run += chr(value).lower()
                continue
            parts.append([frozenset(run[i : i + 3] for i in range(len(run) - 2))])
            run = ""
            if kind is parser.SUBPATTERN:
                parts.append(needs(value[-1]))
            elif kind is parser.BRANCH:
                parts.append(either([way for branch in value[1] for way in needs(branch)]))
            elif kind in (parser.MAX_REPEAT, parser.MIN_REPEAT) and value[0] >= 1:
                parts.append(needs(value[2]))
        return either([frozenset().union(*ways) for ways in product(*parts)])

    return needs(parser.parse(pattern))


def _candidates(texts: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Which rules may match which documents: ``found_in`` and ``kinds``, from postings of the trigrams that rules ask for."""
    trigrams = sorted({t for ways in queries.values() for way in ways for t in way})
    listed = f"array({', '.join(map(text_literal, trigrams))})"
    blocks = 1 + texts.count() // POSTING_ROWS
    present = query(
        f"""SELECT key, pmod(xxhash64(key), {blocks}) AS block, explode(filter({listed}, t -> contains(low, t))) AS trigram
            FROM (SELECT key, lower(text) AS low FROM {{t}})""", t=texts)
    postings = present.groupBy("block", "trigram").agg(F.collect_set("key").alias("keys"))
    index = postings.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "keys"))).alias("of"))

    def matching(ways: list[frozenset[str]]) -> str:
        both = []
        for way in ways:
            first, *rest = (f"coalesce(try_element_at(of, {text_literal(t)}), CAST(array() AS ARRAY<BIGINT>))" for t in sorted(way))
            for other in rest:
                first = f"array_intersect({first}, {other})"
            both.append(first)
        return f"array_distinct(flatten(array({', '.join(both)})))"

    lists = ", ".join(f"named_struct('kind', {text_literal(kind)}, 'keys', {matching(ways)})" for kind, ways in queries.items())
    return query(
        f"SELECT key AS found_in, collect_set(kind) AS kinds FROM (SELECT found.kind, explode(found.keys) AS key FROM (SELECT explode(array({lists})) AS found FROM {{i}})) GROUP BY key", i=index)


def _spans(rule: Rule, place: int) -> str:
    """SQL text for the matches of a rule in column ``text``: place, start and end of each.

    A pattern's matches and the text between them, laid end to end, give the positions.
    """
    pattern = text_literal(rule.pattern)
    pieces = f"transform(arrays_zip(split(text, {pattern}, -1), regexp_extract_all(text, {pattern}, 0), regexp_extract_all(text, {pattern}, {rule.part})), p -> named_struct('gap', length(p.`0`), 'hit', length(p.`1`), 'part', length(p.`2`)))"
    none = "CAST(array() AS ARRAY<STRUCT<start: BIGINT, place: INT, end: BIGINT>>)"
    step = f"named_struct('at', a.at + p.gap + coalesce(p.hit, 0), 'found', if(p.part >= {rule.least}, concat(a.found, array(named_struct('start', a.at + p.gap, 'place', {place}, 'end', a.at + p.gap + p.hit))), a.found))"
    return f"CASE WHEN text RLIKE {pattern} THEN aggregate({pieces}, named_struct('at', 0L, 'found', {none}), (a, p) -> {step}, a -> a.found) ELSE {none} END"


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Find secrets in every row of ``docs`` (``doc_id``, ``text``).

    Each rule's pattern is turned into a query for trigrams; postings of these
    trigrams name the documents where the rule can match, and only those are
    searched with the pattern.  Rules without a mandatory trigram search
    every document.

    Returns ``doc_id`` and ``secrets``: kind, start and end (code points, end
    exclusive), ordered by start and then as the rules are listed.  Matches
    of one rule never overlap.  Null and empty texts have none; repeated rows
    give equal results.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("key"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: ways for kind, ways in queries.items() if frozenset() not in ways}
    if indexed:
        texts = texts.join(_candidates(texts, indexed), F.expr("key = found_in"), "left")
    spans = ", ".join(
        f"CASE WHEN array_contains(kinds, {text_literal(rule.kind)}) THEN {_spans(rule, place)} END" if rule.kind in indexed else _spans(rule, place)
        for place, rule in enumerate(rules))
    kinds = f"array({', '.join(text_literal(rule.kind) for rule in rules)})"
    return texts.selectExpr("doc_id", f"array_sort(flatten(filter(array({spans}), s -> s IS NOT NULL))) AS found").selectExpr(
        "doc_id", f"transform(found, s -> named_struct('kind', element_at({kinds}, s.place + 1), 'start', s.start, 'end', s.end)) AS secrets")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find secrets in all documents, counted by kind, with a digest of the three basic kinds."""
    basic = tuple(rule.kind for rule in RULES[:3])
    text = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return find_secrets(w.documents(spark, sf_dir)).selectExpr(
        "doc_id", *(f"CAST(size(filter(secrets, s -> s.kind = '{k}')) AS BIGINT) AS n_{k}" for k in basic),
        f"sha2({text.format(f'filter(secrets, s -> s.kind IN {basic})')}, 256) AS base_sha256", f"{text.format('secrets')} AS spans")
