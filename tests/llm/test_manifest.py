"""The manifest against a plain Python version of the same folds."""

import hashlib
import re
import zlib

import pytest

from orchard.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def proofs(leaves):
    """The root over ``leaves`` and, for each, the folds on its way up: (left, right)."""
    paths, nodes = [[] for _ in leaves], [(d, [i]) for i, d in enumerate(leaves)]
    while len(nodes) > 1:
        folded = []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for at, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(("".join(d for d, _ in run[:at]), "".join(d for d, _ in run[at + 1 :])))
            folded.append((digest(*(d for d, _ in run)), [i for _, below in run for i in below]))
        nodes = folded
    return nodes[0][0], paths


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for lang in langs:
        found = sorted(groups[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((found, *proofs([leaf(r) for r in found])))
    root, above = proofs([t[1] for t in trees])
    out = []
    for (found, subroot, paths), rest in zip(trees, above, strict=True):
        for row, path in zip(found, paths, strict=True):
            changed = row
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4]:
                changed = (*row[:4], re.sub("[A-Z]", lambda m: m[0].lower(), row[4]))
            folded = leaf(changed)
            for left, right in path + rest:
                folded = digest(left, folded, right)
            out.append((row[0], leaf(row), subroot, root, digest(*(a + b for a, b in path + rest)), folded, folded == root))
    return out


def key(row):
    return tuple(str(v) for v in row)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 70, "de": 9, None: 8, "": 1, "É": 2}, {f"l{i}": 1 + i % 3 for i in range(11)}])
def test_manifest_equals_plain_folds(spark, scratch_dir, sizes):
    rows, n = [], 0
    for lang, count in sizes.items():
        for _ in range(count):
            text = [None, "", "Größe A:1", "plain text", "X" * 5000][n % 5]
            rows.append((n * 7 % 1000, None if n % 4 == 0 else "web", lang, None if n % 6 == 0 else n, text))
            n += 1
    rows += rows[:3] if n > 3 else []  # repeated rows are leaves of their own
    schema = "doc_id long, source string, lang string, n_chars long, text string, tree int, path string"
    spark.createDataFrame([(*r, 1, "x") for r in rows], schema).write.parquet(f"{scratch_dir}/documents.parquet")
    got = manifest.document_manifest(spark, scratch_dir)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=key) == sorted(expected(rows), key=key)


def test_rows_without_id_and_empty_table(spark, scratch_dir):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    rows = [(None, None, None, None, None), (None, "a", "en", 1, "A"), (3, "a", "en", 1, "A")]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/some/documents.parquet")
    got = manifest.document_manifest(spark, f"{scratch_dir}/some").collect()
    assert sorted(map(tuple, got), key=key) == sorted(expected(rows), key=key)
    spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert manifest.document_manifest(spark, f"{scratch_dir}/none").count() == 0
