"""Near duplicates against exhaustive comparison of made-up documents."""

from __future__ import annotations

import random
import re

from bomlens.llm import near_dup


def shingle_set(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def by_hand(rows):
    """Components over all pairs."""
    sets = {i: shingle_set(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            x, y = sets[a], sets[b]
            if 100 * len(x & y) >= 85 * len(x | y):
                a_root, b_root = root(a), root(b)
                parent[max(a_root, b_root)] = min(a_root, b_root)
    return {(i, len(s), root(i), root(i) == i) for i, s in sets.items()}


def made_up(rng, n_groups, copies, n_words, edits):
    rows = [None, "", " \n ", "one", "One", "two words", "a b c d", "a b c d e", "ÄB c", "äB c"]
    passage = [f"p{i}" for i in range(60)]
    for g in range(n_groups):
        base = [f"w{rng.randint(0, 5000)}" for _ in range(rng.choice(n_words))]
        if g % 3 == 0:
            base[5:5] = passage
        for _ in range(rng.choice(copies)):
            words = list(base)
            for _ in range(rng.choice(edits)):
                words[rng.randrange(len(words))] = f"e{rng.randint(0, 99999)}"
            rows.append(rng.choice([" ", "\n", "  "]).join(words))
    rows = list(enumerate(rows, 7))
    rng.shuffle(rows)
    return rows


def result(spark, rows):
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n long")
    return {tuple(r) for r in near_dup.near_duplicates(docs.repartition(5)).collect()}


def test_small_groups_match_all_pairs(spark):
    rows = made_up(random.Random(1), 120, [1, 1, 2, 5], [20, 60, 300], [0, 1, 2, 4, 8])
    assert result(spark, rows) == by_hand(rows)


def test_one_large_group_matches_all_pairs(spark):
    """Copies with one edit each are linked through the original only."""
    rng = random.Random(2)
    rows = made_up(rng, 1, [700], [100], [1]) + [(1, None)]
    base = by_hand(rows)
    assert result(spark, rows) == base


def test_blocks_of_a_large_group_match_all_pairs(spark, monkeypatch):
    """A group dealt over many tasks, with small and large sets in each."""
    monkeypatch.setattr(near_dup, "TASK_SHINGLES", 12_000)
    rows = made_up(random.Random(3), 2, [250], [100], [0, 1, 2, 4])
    assert result(spark, rows) == by_hand(rows)


def test_unlinked_members_are_not_dealt_to_more_tasks(spark):
    """A group that fits one task goes there once, however few of it are linked."""
    members = spark.range(1000).selectExpr("id AS doc_id", "7L AS group", "150L AS n_shingles")
    tasks = near_dup._tasks(members)
    assert tasks.count() == 1000 and tasks.select("task").distinct().count() == 1


def test_threshold_is_a_parameter(spark):
    """Two texts of similarity 90 / 110, between both thresholds."""
    words = [f"w{i}" for i in range(114)]
    texts = [" ".join(words), " ".join(words[:94])]
    sets = [shingle_set(t) for t in texts]
    assert 0.8 <= len(sets[0] & sets[1]) / len(sets[0] | sets[1]) < 0.85
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = lambda percent: near_dup.near_duplicates(docs, percent).where("kept").count()
    assert (kept(85), kept(80)) == (2, 1)


def test_empty_table(spark):
    assert result(spark, []) == set()
