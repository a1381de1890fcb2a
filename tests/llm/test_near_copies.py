"""Groups of near copies against a comparison of all pairs."""

import random
import re

import numpy as np

from orchard.llm import near_copies


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1 if words else 0)))


def expected(rows):
    sets = [shingle_set(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    out = []
    for i, (key, _) in enumerate(rows):
        least = min((k for (k, _), g in zip(rows, group, strict=True) if g == group[i] and k is not None), default=None)
        out.append((key, len(sets[i]), least, key is not None and key == least))
    return sorted(out, key=str)


def grouped(spark, rows):
    df = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], "doc_id long, text string, node int, band string, size int")
    return near_copies.group_near_copies(df)


def test_groups_equal_comparison_of_all_pairs(spark):
    """Made-up texts: a chain of near copies, a hub with edits that differ from each other, a shared
    template without any similar pair, copies, short texts and odd ones."""
    rng = random.Random(7)

    def fresh(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    texts, chain = [], fresh(120)
    for _ in range(10):
        texts.append(" ".join(chain))
        chain[rng.randrange(120)] = "new"
        chain[rng.randrange(120)] = "newer"
    hub = fresh(200)
    for _ in range(40):
        edited = list(hub)
        for _ in range(5):
            edited[rng.randrange(200)] = fresh(1)[0]
        texts.append(" ".join(edited))
    template = fresh(60)
    texts += [" ".join(template + fresh(25)) for _ in range(30)]
    texts += [texts[3].upper() + "\n", "a b c", "A\tb  c", "a b", "one", "one.", "", None, " \r\n", "\x00 b c d", "b c d", "é x é", "la " * 90_000]
    rows = [(len(texts) - i, t) for i, t in enumerate(texts)]
    rows += [(None, texts[0]), (None, "nobody else has this"), rows[5]]
    got = grouped(spark, rows)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_empty_table_and_texts_without_partners(spark):
    assert grouped(spark, []).count() == 0
    assert sorted(map(tuple, grouped(spark, [(2, "a b"), (1, None)]).collect())) == [(1, 0, 1, True), (2, 1, 2, True)]


def test_signatures_agree_as_often_as_sets_do():
    """For sets with fewer members than bins, too."""
    rng = np.random.default_rng(1)
    for size in (5, 40, 1000):
        shares = []
        for _ in range(60):
            both = rng.integers(0, 2**64, size, np.uint64)
            other = both.copy()
            other[: size // 5] = rng.integers(0, 2**64, size // 5, np.uint64)
            a, b = near_copies.signatures(np.concatenate([both, other]), np.array([0, size, 2 * size]))
            shares.append((a == b).mean())
        assert abs(np.mean(shares) - 0.8 / 1.2) < 0.04
