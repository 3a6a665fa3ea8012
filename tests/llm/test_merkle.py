"""Merkle proofs against trees built node by node."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tripmart.llm import merkle


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """The root of some leaves and the siblings of each, level by level."""
    paths, level = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(level) > 1:
        above = []
        for left, right in zip(level[::2], [*level[1::2], None]):
            for i in left[1]:
                paths[i].append(("", right[0] if right else ""))
            for i in right[1] if right else []:
                paths[i].append((left[0], ""))
            above.append((digest(left[0] + (right[0] if right else "")), left[1] + (right[1] if right else [])))
        level = above
    return level[0][0], paths


@pytest.fixture(scope="module")
def rows():
    """Groups of 1 to 1,100 rows, more than a block holds; one without name, one row twice, a null key."""
    sizes = {None: 3, "": 1, "a": 1100, "b": 256, "é": 257, "z": 2}
    made = [(100_000 * g + i, lang, f"text {i}" if i % 5 else None) for g, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    return made + [made[-1], (None, "a", "x")]


def test_proofs_equal_those_of_plain_trees(spark, rows):
    table = spark.createDataFrame(rows, "id long, lang string, root string").repartition(7)
    hashed = table.withColumn("leaf", merkle.record_hash(["id", "lang", "root"]))
    found = merkle.with_proofs(hashed, "leaf", "lang", "id")
    found = found.withColumn("folded", merkle.folded("leaf", "path")).collect()

    sized = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(row[1], []).append((row[0], digest("".join(map(sized, row)))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for _, leaf in groups[g]]) for g in order}
    root, last = tree([trees[g][0] for g in order])
    expected = []
    for g, above in zip(order, last):
        for (i, leaf), path in zip(groups[g], trees[g][1]):
            expected.append((str(i), leaf, trees[g][0], root, path + above))
    got = [(str(r.id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found]
    assert sorted(got) == sorted(expected)
    assert {r.folded for r in found} == {root}


def test_a_changed_row_does_not_fold_to_the_root(spark, rows):
    table = spark.createDataFrame(rows[:40], "id long, lang string, text string")
    hashed = table.select("*", merkle.record_hash(["id", "text"]).alias("leaf"), merkle.record_hash(["id", F.lit("changed")]).alias("other"))
    proven = merkle.with_proofs(hashed, "leaf", "lang", "id")
    assert proven.where(merkle.folded("other", "path") == proven.root).count() == 0


def test_no_rows_have_no_proofs(spark):
    none = spark.createDataFrame([], "id long, lang string, leaf string")
    assert merkle.with_proofs(none, "leaf", "lang", "id").count() == 0
