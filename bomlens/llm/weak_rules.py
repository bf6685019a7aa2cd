"""Quality filtering by weak supervision.

No single rule decides. Each rule votes a text good or bad, or abstains.
Expectation-maximisation over the whole corpus estimates how far each rule can
be trusted, without labels, and a text's posterior probability of being good
takes the place of a must-pass-all filter.

Texts with the same votes are alike to the model, so all it needs from the
corpus is how often each combination of votes occurs: at most
``3 ** len(rules)`` rows, whatever the corpus size. Measuring the texts is
row-local column work, without Python on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomlens.staging import materialize

GOOD, BAD, ABSTAIN = 1, 0, 2
STEPS = 50
#: How often a sensible rule votes BAD, GOOD or abstains on good texts, on
#: those with the fault it looks for, and on those with another fault; and
#: what part of the corpus this expectation weighs as much as.
EXPECTED = {
    "good": (0.003, 0.897, 0.1),
    "own fault": (0.9, 0.02, 0.08),
    "other fault": (0.1, 0.75, 0.15),
}
EXPECTED_WEIGHT = 0.02
#: A rule that votes BAD on more good texts than this is no rule worth having.
MAX_FALSE_ALARMS = 0.005
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW = 3

_WORD = r"[^\x20\x09-\x0D]+"
_MARKS = r"[#*$%&|<>]+"


def measures(docs: DataFrame) -> DataFrame:
    """What the rules look at, for every whole text: doc_id, n_words,
    word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words, n_distinct
    and n_upper. A null text counts as an empty one."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select(
        "doc_id",
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
    )
    word = lambda i: F.get("words", i)
    # Each window's hash and place share one number, with as many low bits for
    # the place as it takes; equal windows are neighbours once sorted.
    bits = F.length(F.bin(F.size("words").cast("long")))
    windows = F.when(
        F.size("words") >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - WINDOW),
            lambda i: F.call_function("shiftleft", F.xxhash64(*[word(i + k) for k in range(WINDOW)]), F.col("bits"))
            .bitwiseOR(i.cast("long")),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", _MARKS, ""))).cast("long").alias("n_symbols"),
        (F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))).cast("long").alias("n_upper"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
        "words",
        bits.alias("bits"),
    )
    listed = counted.withColumn("sorted", F.sort_array(windows)).drop("words")
    same = lambda x, other: F.coalesce(
        F.call_function("shiftright", x, F.col("bits")) == F.call_function("shiftright", other, F.col("bits")),
        F.lit(False),
    )
    found = F.filter(
        "sorted",
        lambda x, i: same(x, F.get("sorted", i + 1)) | ((i > 0) & same(x, F.get("sorted", i - 1))),
    )
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1
    places = F.sort_array(F.transform(found, lambda x: x.bitwiseAND(low)))
    placed = listed.withColumn("places", places).drop("sorted")
    covered = F.aggregate(
        F.transform(
            "places",
            lambda p, i: F.least(F.lit(WINDOW).cast("long"), F.coalesce(F.get("places", i + 1) - p, F.lit(WINDOW))),
        ),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    return placed.withColumn("n_repeat_words", covered).drop("places", "bits")


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def votes() -> dict[str, Column]:
    """The rules over the columns of ``measures``. Each votes BAD on a clear
    fault, GOOD if its measure is as in ordinary prose, else abstains."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    mean = F.col("word_chars") / n
    symbols = F.col("n_symbols") / n
    repeated = F.col("n_repeat_words") / n
    lines = F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))
    distinct = F.col("n_distinct") / F.pow(n, F.lit(0.75))
    upper = F.col("n_upper") / F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "length": _vote(F.col("n_words") >= 100, F.col("n_words") < 20),
        "word_length": _vote((mean >= 3.5) & (mean <= 9), (mean < 2.5) | (mean > 14)),
        "symbols": _vote(symbols < 0.02, symbols > 0.2),
        "repeated_words": _vote(repeated < 0.15, repeated > 0.3),
        "repeated_lines": _vote(lines < 0.1, lines > 0.5),
        "variety": _vote(distinct > 1.2, distinct < 0.5),
        "capitals": _vote(upper < 0.12, upper > 0.4),
    }


def posteriors(patterns: list[tuple[tuple[int, ...], int]], steps: int = STEPS) -> list[float]:
    """The probability of being good for each combination of votes.

    ``patterns`` holds the combinations with their counts. A text is good, or
    bad with one main fault, the one that some rule is there to see; texts
    with different faults have little else in common. For each of these
    classes every rule has a probability of each vote, and expectation-
    maximisation fits them together with the sizes of the classes. ``EXPECTED``
    counts as so many texts more, which ties the classes to their meaning:
    without labels, the fit could as well split the corpus by something else.
    """
    if not patterns:
        return []
    rules = range(len(patterns[0][0]))
    classes = range(len(rules) + 1)  # the last one is good
    held = EXPECTED_WEIGHT * sum(n for _, n in patterns)
    belief = []
    for votes, _ in patterns:
        faults = votes.count(BAD)
        belief.append([(v == BAD) / max(1, faults) for v in votes] + [float(not faults)])
    for _ in range(steps):
        sizes = [sum(n * b[c] for (_, n), b in zip(patterns, belief, strict=True)) for c in classes]
        chance = []
        for c in classes:
            own = []
            for rule in rules:
                kind = "good" if c == len(rules) else "own fault" if c == rule else "other fault"
                seen = [held * x for x in EXPECTED[kind]]
                for (votes, n), b in zip(patterns, belief, strict=True):
                    seen[votes[rule]] += n * b[c]
                rates = [x / (sizes[c] + held) for x in seen]
                if kind == "good":
                    rates[BAD] = min(rates[BAD], MAX_FALSE_ALARMS)
                own.append([math.log(x) for x in rates])
            chance.append(own)
        belief = []
        for votes, _ in patterns:
            odds = [
                math.log(sizes[c] + 1) + sum(chance[c][rule][v] for rule, v in enumerate(votes))
                for c in classes
            ]
            weights = [math.exp(x - max(odds)) for x in odds]
            belief.append([w / sum(weights) for w in weights])
    return [b[-1] for b in belief]


def quality_rules(docs: DataFrame) -> DataFrame:
    """One row per document: its measures, base_failed, probability, kept.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``base_failed`` marks texts too short or too repetitive to judge
    (null and empty ones among them); the others are ``kept`` from a
    posterior of 0.5.
    """
    rules = votes()
    measured = materialize(measures(docs).select("*", F.array(*rules.values()).alias("votes")))
    counts = measured.groupBy("votes").count().collect()  # at most 3 ** len(rules) rows
    patterns = sorted((tuple(r["votes"]), r["count"]) for r in counts)
    known = docs.sparkSession.createDataFrame(
        [(list(v), p) for (v, _), p in zip(patterns, posteriors(patterns), strict=True)],
        "votes array<int>, probability double",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return measured.join(F.broadcast(known), "votes").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("probability") >= 0.5)).alias("kept"),
        "probability",
        "votes",
    )
