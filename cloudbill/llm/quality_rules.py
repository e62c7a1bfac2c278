"""Quality rules learned from labelled documents, as an ordered list of threshold conditions.

Rules are found one at a time by sequential covering.  A rule grows by the
condition that gains most on two thirds of the labelled documents that no
earlier rule covers, and is pruned on the remaining third.  All that learning
needs is counts by feature and threshold, which Spark sums over all labelled
documents; the result is one SQL ``CASE`` expression.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudbill.llm import work as w
from cloudbill.sql import query

#: What conditions may test, as SQL over the counts of ``text_counts``.
FEATURES = {
    "letters_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_word": "n_marks / n_words",
    "capitals_share": "n_capitals / word_chars",
    "repeated_lines_share": "n_dup_lines / n_lines",
    "repeated_words_share": "n_repeat_words / n_words",
    "words": "CAST(n_words AS DOUBLE)",
}
#: Quantiles of each feature among labelled documents that serve as thresholds.
QUANTILES = (0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.85, 0.9, 0.93, 0.95, 0.97, 0.98, 0.99)
MAX_RULES = 8
MAX_CONDITIONS = 3
#: A rule must be right for this share of the documents it was pruned on, and cover so many.
LEAST_PRECISION = 0.9
LEAST_COVER = 5

#: A condition: feature, number of its threshold, and whether values above it are meant.
Condition = tuple[str, int, bool]


def text_counts(docs: DataFrame) -> DataFrame:
    """Count words, characters, symbols and repetitions in every row of ``docs`` (``doc_id``, ``text``).

    Words are separated by ASCII white space.  ``n_repeat_words`` counts the
    words inside three-word windows that occur twice or more, the first
    occurrence included; ``n_dup_lines`` the lines with a word that equal an
    earlier line.  A null or blank text has zero of everything.
    """
    blank = r"' \t\n\u000B\u000C\r'"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    split = texts.selectExpr("doc_id", "text", f"filter(split(btrim(text, {blank}), '{w.SPACE}+'), word -> word <> '') AS words")
    counted = split.selectExpr(
        "doc_id", "CAST(size(words) AS BIGINT) AS n_words", "CAST(length(array_join(words, '')) AS BIGINT) AS word_chars",
        "CAST(length(text) - length(translate(text, '#*$%&|<>', '')) AS BIGINT) AS n_symbols",
        "CAST(length(text) - length(translate(text, '!?', '')) AS BIGINT) AS n_marks",
        "CAST(length(text) - length(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '')) AS BIGINT) AS n_capitals",
        f"filter(split(text, '\\n'), line -> line RLIKE '{w.WORD}') AS lines",
        "if(size(words) < 4, CAST(array() AS ARRAY<BIGINT>), transform(slice(words, 1, size(words) - 2), (word, i) -> xxhash64(word, words[i + 1], words[i + 2]))) AS windows")
    # only texts in which a window occurs twice need the windows in order
    ordered = counted.selectExpr(
        "* EXCEPT (lines, windows)", "CAST(size(lines) AS BIGINT) AS n_lines", "CAST(size(lines) - size(array_distinct(lines)) AS BIGINT) AS n_dup_lines",
        "if(size(array_distinct(windows)) = size(windows), NULL, array_sort(transform(windows, (hash, i) -> named_struct('hash', hash, 'at', i)))) AS ordered")
    repeated = ordered.selectExpr(
        "* EXCEPT (ordered)",
        "sort_array(transform(filter(ordered, (x, i) -> coalesce(get(ordered, i - 1).hash = x.hash, false) OR coalesce(get(ordered, i + 1).hash = x.hash, false)), x -> x.at)) AS places")
    covered = "aggregate(places, named_struct('end', 0, 'n', 0L), (a, at) -> named_struct('end', at + 3, 'n', a.n + at + 3 - greatest(a.end, at)), a -> a.n)"
    return repeated.selectExpr("* EXCEPT (places)", f"coalesce({covered}, 0L) AS n_repeat_words")


def _holds(condition: Condition) -> str:
    feature, threshold, above = condition
    return f"{feature} {'>' if above else '<='} {threshold}"


def _gain(before: tuple[int, int], after: tuple[int, int]) -> float:
    """How much a further condition gains: positives kept, weighted by how much purer they are."""
    if not after[0]:
        return 0.0
    return after[0] * (log2(after[0] / sum(after)) - log2(before[0] / sum(before)))


def learn_rules(labelled: DataFrame, thresholds: dict[str, list[float]], work: w.WorkTables) -> list[list[Condition]]:
    """Rules that recognise bad documents, best first.

    ``labelled`` has ``doc_id``, the features and ``bad`` (boolean).  Values
    are first replaced by the number of thresholds they exceed; then every
    step is one aggregation over all labelled documents that returns a count
    for each feature and step.
    """
    steps = ", ".join(f"size(filter(array({', '.join(f'{t!r}D' for t in of)}), t -> {name} > t)) AS {name}" for name, of in thresholds.items())
    cells = query(f"SELECT {steps}, pmod(xxhash64(doc_id), 3) = 0 AS pruning, bad FROM {{l}}", l=labelled)
    cells = work.keep("cells", cells.groupBy(*thresholds, "pruning").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")))
    rules: list[list[Condition]] = []
    uncovered = "true"
    while len(rules) < MAX_RULES:
        rule: list[Condition] = []
        while len(rule) < MAX_CONDITIONS:
            covered = " AND ".join(["NOT pruning", uncovered, *map(_holds, rule)])
            listed = ", ".join(f"named_struct('feature', '{name}', 'step', {name})" for name in thresholds)
            counts = query(
                f"""SELECT f.feature, f.step, sum(bad) AS bad, sum(good) AS good
                    FROM (SELECT explode(array({listed})) AS f, bad, good FROM {{c}} WHERE {covered}) GROUP BY 1, 2""", c=cells).collect()
            first = [row for row in counts if row.feature == next(iter(thresholds))]
            total = sum(row.bad for row in first), sum(row.good for row in first)
            if not total[0] or not total[1]:
                break
            options = []
            for name, of in thresholds.items():
                for step in range(len(of)):
                    for above in (True, False):
                        side = [row for row in counts if row.feature == name and (row.step > step) == above]
                        options.append((_gain(total, (sum(r.bad for r in side), sum(r.good for r in side))), (name, step, above)))
            gain, best = max(options)
            if gain <= 0:
                break
            rule.append(best)
        if not rule:
            break
        # prune: keep as many of the first conditions as do best on the documents set apart
        tested = ", ".join(
            f"coalesce(sum(bad) FILTER (WHERE {test}), 0) AS bad{n}, coalesce(sum(good) FILTER (WHERE {test}), 0) AS good{n}"
            for n in range(1, len(rule) + 1) for test in [" AND ".join(map(_holds, rule[:n]))])
        row = query(f"SELECT {tested} FROM {{c}} WHERE pruning AND {uncovered}", c=cells).first()
        worth = [((row[f"bad{n}"] - row[f"good{n}"]) / max(1, row[f"bad{n}"] + row[f"good{n}"]), n) for n in range(1, len(rule) + 1)]
        n = max(worth, key=lambda x: (x[0], -x[1]))[1]
        if row[f"bad{n}"] < LEAST_COVER or row[f"bad{n}"] < LEAST_PRECISION * (row[f"bad{n}"] + row[f"good{n}"]):
            break
        rules.append(rule[:n])
        uncovered += f" AND NOT ({' AND '.join(map(_holds, rules[-1]))})"
    return rules


def rules_to_sql(rules: list[list[Condition]], thresholds: dict[str, list[float]]) -> str:
    """The decision list as SQL: the number of the first rule that holds, or 0."""
    when = [" AND ".join(f"{name} {'>' if above else '<='} {thresholds[name][step]!r}D" for name, step, above in rule) for rule in rules]
    return f"CASE {' '.join(f'WHEN {test} THEN {n}' for n, test in enumerate(when, 1))} ELSE 0 END" if rules else "0"


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``text``), having learned from ``labels`` (``doc_id``, ``quality`` 1 or 0).

    Returns ``doc_id``, the counts of ``text_counts``, ``base_failed`` (fewer
    than 50 words, or more than half of them in repeated windows), ``rule``
    (number of the learned rule that speaks against the text, else 0) and
    ``kept``.  Null and blank texts fail.  Without usable labels no rule is
    learned and only the base test counts.
    """
    work = w.WorkTables(docs.sparkSession, "quality")
    counts = work.keep("counts", text_counts(docs))
    features = query(
        f"""SELECT doc_id, {', '.join(f'coalesce(CASE WHEN n_words > 0 THEN {sql} END, 0D) AS {name}' for name, sql in FEATURES.items())},
                   n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, * EXCEPT (doc_id) FROM {{c}}""", c=counts)
    labelled = work.keep("labelled", query(
        f"SELECT f.doc_id, {', '.join(FEATURES)}, quality = 0 AS bad FROM {{f}} f JOIN {{l}} l ON f.doc_id = l.doc_id WHERE NOT base_failed AND quality IS NOT NULL",
        f=features, l=labels.select("doc_id", "quality")))
    cuts = labelled.selectExpr(*(f"percentile_approx({name}, array({', '.join(f'{q}D' for q in QUANTILES)}), 1000) AS {name}" for name in FEATURES)).first()
    thresholds = {name: sorted(set(cuts[name] or [0.0])) for name in FEATURES}
    verdict = rules_to_sql(learn_rules(labelled, thresholds, work), thresholds)
    return query(
        f"SELECT *, NOT base_failed AND rule = 0 AS kept FROM (SELECT doc_id, * EXCEPT (doc_id, {', '.join(FEATURES)}, base_failed), base_failed, {verdict} AS rule FROM {{f}})", f=features)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the quality of all documents by rules learned from the labelled ones."""
    judged = judge_quality(w.documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
