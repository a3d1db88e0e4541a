"""Spelling groups against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from threadsense.llm import spelling
from threadsense.llm.staging import stored


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def brute_force(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_groups_equal_all_pairs(spark):
    # Made-up words over a small alphabet, so that many are one edit apart.
    pick = random.Random(6)
    words = ["".join(pick.choices("abÉé", k=pick.choice([4, 5, 5, 6, 6, 7, 8]))) for _ in range(250)]
    words += ["a" * 3000, "a" * 3001, "STRASSE", "strasse", "straße", "aaaaa", "aaaaaa", "aaaaaaa"]
    texts = [None, "", "1234 __", *(" ".join(pick.choices(words, [1 / (k + 1) for k in range(len(words))], k=60)) for _ in range(60))]
    texts += ["a" * 3000 + "-" + "a" * 3001] * 3 + ["Straße strasse, STRASSE;strasse"] * 3
    df = spark.createDataFrame([(t, "x", k) for k, t in enumerate(texts)], "text string, word string, n int")
    assert {tuple(r) for r in spelling.spelling_variants(df).collect()} == brute_force(texts)
    assert spelling.spelling_variants(df.where("text = ''")).collect() == []


def test_chunks_are_not_gathered_for_a_broadcast(spark):
    words = stored(spark.createDataFrame([("aaaaa", 3), ("aaaab", 4)], "word string, n long"), "words")
    plan = spelling.near_words(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
