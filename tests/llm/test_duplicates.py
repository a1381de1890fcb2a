"""Fingerprints, passages, line chunks and the similarity join against brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from orchard.llm import fingerprints, line_chunks, near_duplicates
from orchard.llm.bit_filter import build_filter, filter_bits, may_hold
from orchard.llm.components import connected_components

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingle_set(text):
    w = words(text)
    return frozenset(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1 if w else 0)))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies in a chain, copies, shared passages, a text that repeats itself, odd rows."""
    rng = random.Random(4)

    def fresh(n):
        return [f"x{rng.randrange(10**6)}" for _ in range(n)]

    base = fresh(200)
    near = [base]
    for _ in range(12):
        near.append(list(near[-1]))
        near[-1][rng.randrange(200)] = "new"
    shared = fresh(55)
    rows = [" ".join(t) for t in near] + [" ".join(base).upper() + "!"] + [" ".join(fresh(70) + shared + fresh(k)) for k in (0, 90)]
    return rows + ["la " * 3000, "la " * 500, " ".join(fresh(300)), "", None, "a b", "A, b", "..."]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")


def test_similarity_join_equals_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)  # several blocks for one group
    sets = [shingle_set(t) for t in texts]
    distinct = list(dict.fromkeys(sets))
    linked = {a: {b for b in distinct if b != a and a | b and len(a & b) >= 0.8 * len(a | b)} for a in distinct}
    class_of = {}
    for a in distinct:
        if a not in class_of:
            group, todo = {a}, [a]
            while todo:
                new = linked[todo.pop()] - group
                group |= new
                todo += new
            class_of |= dict.fromkeys(group, min(i for i, s in enumerate(sets) if s in group))
    want = {i: (class_of[s], len(linked[s]), sets.count(s)) for i, s in enumerate(sets)}
    got = {r["doc_id"]: (r["class_id"], r["n_links"], r["n_copies"]) for r in near_duplicates.join_similar(frame(spark, texts)).collect()}
    assert got == want
    assert near_duplicates.join_similar(frame(spark, texts).limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_filter_grows_with_its_hashes(spark):
    n = 8_000_000
    bits = build_filter(spark.range(n).selectExpr("xxhash64(id) as hash"), "hash", filter_bits(n))
    known, others = (spark.range(low, low + 50_000).selectExpr("xxhash64(id) as hash").toArrow()["hash"].to_numpy().view(np.uint64) for low in (0, n))
    assert may_hold(bits, known).all()
    assert may_hold(bits, others).mean() < 0.025


def test_repeated_line_chunks_stay_once(spark):
    lines = [f"line {i} of a passage" for i in range(40)]
    texts = ["\n".join(["own a", *lines, "end a"]), "\n".join(["own b", "more b", *lines, "end b"]), "\n".join(lines), "one line", "one line", None, ""]
    rows = frame(spark, texts).withColumnRenamed("node", "row")
    result = {r["doc_id"]: r for r in line_chunks.remove_repeated_chunks(rows).collect()}
    assert [result[i]["text"] for i in (0, 3, 4, 5, 6)] == [texts[i] for i in (0, 3, 4, 5, 6)]
    assert (result[1]["text"], result[1]["removed_lines"]) == ("own b\nmore b\nend b", 40)
    assert (result[2]["text"], result[2]["removed_lines"]) == ("", 40)
    assert [result[i]["removed_lines"] for i in (0, 3, 4, 5, 6)] == [0] * 5


def test_line_deduplication_keeps_columns_with_any_name(spark):
    names = ["_id", "_row", "_places", "_NEW", "id", "row"]
    rows = [(i, f"own {i}\na\nb\nc", *(f"{n}{i}" for n in names)) for i in range(3)] + [(None, None, *names)]
    df = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    result = line_chunks.remove_repeated_chunks(df)
    assert result.columns == [*df.columns, "removed_lines"]
    got = {r["doc_id"]: tuple(r) for r in result.collect()}
    assert got == {0: (*rows[0], 0), 1: (1, "own 1\n", *rows[1][2:], 3), 2: (2, "own 2\n", *rows[2][2:], 3), None: (*rows[3], 0)}


def test_short_passages_of_lines_are_removed_between_any_lines(spark):
    passages_of = {n: [f"passage {n} line {i}" for i in range(n)] for n in range(1, 9)}
    texts = ["\n".join(f"{side} {doc} {n} {i}" if i != 3 else "\n".join(lines) for side in "ab" for i in range(4 if side == "a" else 3)) for doc in range(2) for n, lines in passages_of.items()]
    texts += ["x\nx\nx\nx\nx", "p\n\nq\nown", "r\np\nq\n"]
    result = {r["doc_id"]: r for r in line_chunks.remove_repeated_chunks(frame(spark, texts)).collect()}
    assert [result[i]["removed_lines"] for i in range(16)] == [0] * 9 + [*range(2, 9)]
    for i, n in enumerate(passages_of):
        left = texts[8 + i] if n == 1 else texts[8 + i].replace("\n".join(passages_of[n]) + "\n", "")
        assert result[i]["text"] == texts[i] and result[8 + i]["text"] == left
    assert [result[i]["text"] for i in (16, 17, 18)] == ["x\nx\n", texts[17], "r\n"]


def test_fingerprints_estimate_and_merge(spark):
    texts = [" ".join(f"w{i}" for i in range(a, b)) for a, b in ((0, 3000), (1000, 4000), (0, 60))] + ["", None]
    a, b, small, empty, null = fingerprints.sketches(pa.array(texts), 512)
    assert abs(fingerprints.resemblance(a, b, 512) - 0.5) < 0.1 and abs(fingerprints.containment(a, b, 512) - 2 / 3) < 0.12
    assert abs(fingerprints.distinct_shingles(a, 512) - 2996) < 500 and fingerprints.distinct_shingles(small, 512) == 56
    assert fingerprints.resemblance(empty, null) == 1 and fingerprints.resemblance(empty, a) == 0
    assert fingerprints.from_text(fingerprints.to_text(a)).tolist() == a.tolist()
    rows = spark.createDataFrame([("k", t) for t in texts] + [("e", None), (None, "a")], "key string, text string")
    merged = {r["key"]: r["fingerprint"] for r in fingerprints.merge_fingerprints(fingerprints.add_fingerprints(rows), ["key"]).collect()}
    whole = fingerprints.merge(*(fingerprints.sketches(pa.array([t]))[0] for t in texts[:2]))
    assert merged["k"] == fingerprints.to_text(fingerprints.merge(whole, small[:128])) and merged["e"] == "" and len(merged) == 3


def test_edits_take_the_last_third_from_the_next_document(spark):
    texts = {9: "abcdefghi", 4: "ÄÖ", -3: "", 2: None, 30: "x" * 50, None: "last"}
    order = [30, 9, 4, 2, -3, None]
    import hashlib

    want = {}
    for key, following in zip(order, order[1:] + order[:1], strict=True):
        own, other = texts[key] or "", texts[following] or ""
        third = len(own) // 3
        want[key] = hashlib.sha256((own[: len(own) - third] + other[:third]).encode()).hexdigest()
    got = fingerprints.compare_edits(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["edited_sha256"] for r in got} == want
