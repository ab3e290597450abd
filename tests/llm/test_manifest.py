import hashlib
import random

import pytest

from harrow.llm.merkle_manifest import manifest
from tests.llm.rows import made_up_texts

FIELDS = ["doc_id", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, lang string, n_chars long, text string, seen long, tree string, place long, size string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digest(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels_of(nodes, fanout):
    """All levels of a tree, and for every leaf the runs on its way up."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([sha("".join(last[k : k + fanout])) for k in range(0, len(last), fanout)])
    paths = []
    for place in range(len(nodes)):
        path = []
        for level in levels[:-1]:
            first = place - place % fanout
            path.append((level[first:place], level[place + 1 : first + fanout]))
            place //= fanout
        paths.append(path)
    return levels[-1][0], paths


def brute_manifest(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(row[:4]), row))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: sorted(groups[g], key=lambda r: r[:3]) for g in order}
    tops = {g: levels_of([r[2] for r in trees[g]], fanout) for g in order}
    root, above = levels_of([tops[g][0] for g in order], fanout)
    out = []
    for k, g in enumerate(order):
        for (_, _, leaf, row), path in zip(trees[g], tops[g][1]):
            whole = path + above[k]
            node = digest([row[0], row[1], row[4], row[3]])
            for before, after in whole:
                node = sha("".join(before + [node] + after))
            siblings = "".join("".join(before + after) for before, after in whole)
            out.append((row[0], leaf, tops[g][0], root, sha(siblings), node, node == root))
    return out


def rows_of(texts, seed=1):
    rng = random.Random(seed)
    rows = [(i, rng.choice(["en", "en", "en", "de", "é", None]), len(t or ""), t) for i, t in texts]
    rows += [(7, "en", None, "x"), (7, "en", None, "x"), (None, "en", 2, "no id"), (None, "alone", 3, None)]
    return [(*r, r[2] if r[2] is None or k % 7 else r[2] + 1, "t", 5, "s") for k, r in enumerate(rows)]


@pytest.mark.parametrize("fanout, levels", [(2, 10), (2, 2), (3, 1), (5, 2)])
def test_manifest_matches_brute_force(spark, monkeypatch, fanout, levels):
    monkeypatch.setattr("harrow.llm.merkle_manifest.LEVELS", levels)
    rows = rows_of(made_up_texts())
    found = manifest(
        spark.createDataFrame(rows, SCHEMA).repartition(3), FIELDS, received={"n_chars": "seen"}, fanout=fanout
    ).drop("path").collect()
    expected = brute_manifest(rows, fanout)
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert {r.verified for r in found} == {True, False}


def test_lone_row_and_empty_table(spark):
    one = spark.createDataFrame([(1, None, 2, "ab", 2, "", 0, "")], SCHEMA)
    (row,) = manifest(one, FIELDS).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == digest([1, None, 2, "ab"])
    assert row.proof_sha256 == sha("") and row.path == [] and row.verified
    assert manifest(one.limit(0), FIELDS).count() == 0
