"""The manifest's roots and proofs against trees built in plain Python; all rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from attrsync.llm import merkle


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(values) -> str:
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and per leaf all its siblings as one text."""
    proofs, places, level = [""] * len(nodes), list(range(len(nodes))), nodes
    while len(level) > 1:
        for i, place in enumerate(places):
            proofs[i] += "".join(level[place ^ 1 : (place ^ 1) + 1])
        level, places = [_sha("".join(level[i : i + 2])) for i in range(0, len(level), 2)], [p // 2 for p in places]
    return level[0], proofs


@pytest.mark.parametrize("block_levels", [12, 2])
def test_roots_and_proofs_equal_a_plain_tree(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    sizes = {None: 5, "": 1, "de": 37, "en": 64, "é": 2, "fr": 33}
    rows = [(100 * i + k, lang, None if k % 5 == 0 else f"text é{k}" * k, "x") for i, (lang, n) in enumerate(sizes.items()) for k in range(n)]
    table = spark.createDataFrame(rows[::-1], "id long, lang string, text string, root string").repartition(5)
    got = merkle.manifest(table, ["id", "lang", "text"], key="id", tree="lang", keep=["text"])
    got = got.withColumn("siblings", merkle.siblings(F.col("proof"))).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof")))
    got = {r.id: r for r in got.collect()}
    trees = [(lang, [r for r in rows if r[1] == lang]) for lang in sorted(sizes, key=lambda v: (v is not None, (v or "").encode()))]
    subtrees = [_tree([_leaf(r[:3]) for r in own]) for _, own in trees]
    root, last = _tree([subroot for subroot, _ in subtrees])
    assert len(got) == len(rows)
    for (_, own), (subroot, proofs), rest in zip(trees, subtrees, last):
        for row, proof in zip(own, proofs):
            found = got[row[0]]
            assert (found.leaf, found.subroot, found.root) == (_leaf(row[:3]), subroot, root)
            assert found.siblings == proof + rest and found.folded == root and found.text == row[2]


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "en", "a"), (1, "en", "a"), (None, "en", "b")], "id int, lang string, text string")
    got = merkle.manifest(table, ["id", "text"], key="id", tree="lang").collect()
    leaves = [_leaf([None, "b"]), _leaf([1, "a"]), _leaf([1, "a"])]
    assert sorted(r.leaf for r in got) == sorted(leaves) and {r.root for r in got} == {_tree(leaves)[0]}
    assert merkle.manifest(table.limit(0), ["id"], key="id", tree="lang").count() == 0


def test_a_changed_row_does_not_lead_to_the_root(spark):
    table = spark.createDataFrame([(i, "en", f"row {i}") for i in range(9)], "id int, lang string, text string")
    proofs = merkle.manifest(table, ["id", "text"], key="id", tree="lang")
    changed = F.when(F.col("id") == 4, merkle.leaf_hash(["id", F.lit("forged")])).otherwise(F.col("leaf"))
    assert [r.id for r in proofs.where(merkle.fold(changed, F.col("proof")) != F.col("root")).collect()] == [4]
