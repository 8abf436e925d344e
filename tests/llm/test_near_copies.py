"""Near-copy operators against brute force, on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from attrsync.llm.components import component_roots
from attrsync.llm.embeddings import Tables, _in_buckets, bucket_codes, close_vectors, near_duplicate_vectors, tables_for
from attrsync.llm.repeats import crowded_buckets, pack_windows, repeated_spans, without_repeats
from attrsync.llm.simhash import _at_anchors, close_links, near_duplicate_groups


def _texts():
    """Random words with exact and near copies, shared passages, odd white space, and empty or missing texts."""
    rnd = random.Random(1)
    word = lambda: rnd.choice("abcdefghij") + str(rnd.randrange(60))
    passage = [word() for _ in range(30)]
    texts = []
    for i in range(60):
        words = [word() for _ in range(rnd.choice([1, 3, 12, 13, 14, 200]))]
        if i % 5 == 0:
            words[len(words) // 2 : len(words) // 2] = passage[: 12 + i % 7]
        texts.append("\n ".join(words) if i % 2 else "\t" + " ".join(words) + "  ")
    return texts + [texts[5], texts[5] + " more", "so so " * 40, "so so " * 41, "", None, "\u00a0 \u00e9", None]


def _reachable(n, linked):
    root = list(range(n))
    for _ in range(n):
        for i, j in linked:
            root[i] = root[j] = min(root[i], root[j])
    return root


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    roots = dict(map(tuple, component_roots(spark.createDataFrame(links, "a long, b long")).collect()))
    assert roots == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 130)}


def test_fingerprints_and_groups(spark):
    texts = _texts()
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    got = {r.doc_id: r for r in near_duplicate_groups(rows).collect()}
    prints = []
    for text in texts:
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(r, 42) for r in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    close = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    assert [got[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == _reachable(len(texts), close)


def test_a_crowded_anchor_is_compared_in_blocks_without_losing_links(spark):
    """Fingerprints that differ in the last 14 bits only, so that all of them meet at a few anchors."""
    rnd = random.Random(9)
    prints = [(7 << 40) + low for low in rnd.sample(range(1 << 14), 400)]
    rows = spark.createDataFrame(list(enumerate(prints)), "rep long, fingerprint long")
    whole, split = (_at_anchors(rows, n).groupBy("part").count().agg(F.max("count")).first()[0] for n in (1000, 20))
    assert whole == 400 and split <= 80
    close = [(i, j) for i in range(400) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    expected = _reachable(400, close)
    assert len(set(expected)) > 1
    for block_rows in (1000, 20):
        roots = {r.node: r.root for r in component_roots(close_links(rows, 2, block_rows)).collect()}
        assert [roots.get(i, i) for i in range(400)] == expected


def test_repeated_passages_are_cut_from_later_documents(spark):
    texts = _texts()
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], "x")], "doc_id long, text string, first string")
    got = {r.doc_id: r for r in without_repeats(rows, counts=True).collect()}
    seen = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        cut = set()
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k : k + 13]), i) < i:
                cut.update(range(k, k + 13))
        kept = [w for k, w in enumerate(words) if k not in cut]
        assert (got[i].text or "").encode().split() == kept, i
        assert (got[i].n_words, got[i].n_removed, got[i].first) == (len(words), len(cut), "x")
        assert cut or got[i].text == text
    assert got[None].text == texts[0]


def test_a_passage_that_crowds_a_bucket_is_found_window_by_window(spark):
    rows = spark.createDataFrame(list(enumerate(_texts())), "doc_id long, text string").repartition(5)
    covered = [
        {(r.doc_id, k) for r in repeated_spans(rows, 13, limit).collect() for k in range(r.first, r.stop)}
        for limit in (0, 300, 1 << 30)
    ]
    assert covered[0] and covered[0] == covered[1] == covered[2]
    crowded = crowded_buckets(rows, 13, 16, 2000)
    assert 0 < len(crowded) < 16
    packed = pack_windows(rows, 13, 16, crowded).where("words is not null").select("bucket").distinct().collect()
    assert packed and not {r.bucket for r in packed} & set(crowded.tolist())


def test_vectors_are_linked_from_a_cosine_of_nine_tenths(spark):
    random_ = np.random.default_rng(3)
    base = random_.standard_normal((60, 16))
    near = base[:20] + 0.05 * random_.standard_normal((20, 16))
    vectors = [*base.tolist(), *near.tolist(), base[0].tolist(), [0.0] * 16, None, [], [float("nan")] * 16, [None] * 16, [1.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_duplicate_vectors(rows).collect()}
    assert len(got) == len(vectors)
    unit = np.array([np.array(v) / np.linalg.norm(v) for v in vectors[:81]])
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    assert [got[i].n_links for i in range(len(vectors))] == links.sum(axis=1).tolist() + [0] * 6
    roots = _reachable(81, list(zip(*np.nonzero(links)))) + list(range(81, len(vectors)))
    assert [got[i].component_id for i in range(len(vectors))] == roots


def test_very_large_and_small_components_link_like_others(spark):
    vectors = [[1e200, 2e200], [1.0, 2.0], [1e-200, 2e-200], [2e200, -1e200]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(rows).collect()}
    assert got == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (0, 3)}


def test_a_crowded_bucket_is_compared_in_blocks_without_losing_links(spark):
    random_ = np.random.default_rng(5)
    vectors = random_.standard_normal(16) + 0.25 * random_.standard_normal((300, 16))
    rows = spark.createDataFrame([(i, 1 + i % 3, v) for i, v in enumerate(vectors.tolist())], "rep long, size long, embedding array<double>")
    assert _in_buckets(rows, Tables(24, 6), 20).groupBy("part").count().agg(F.max("count")).first()[0] <= 80
    links = [
        {r.rep: r.links for r in close_vectors(rows, 0.9, n).groupBy("rep").agg(F.sum("links").alias("links")).collect()}
        for n in (20, 1000)
    ]
    assert len(links[0]) > 200 and links[0] == links[1]


def test_more_vectors_are_compared_with_a_smaller_share_and_still_found():
    """Random vectors, and for each one at a cosine of 0.9: who shares a bucket in any table."""
    random_ = np.random.default_rng(6)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    one, other = unit(random_.standard_normal((1500, 64))), random_.standard_normal((1500, 64))
    beside = unit(other - (other * one).sum(axis=1, keepdims=True) * one)
    near = 0.9 * one + np.sqrt(1 - 0.81) * beside
    shares = []
    for vectors in (10_000, 1_000_000, 100_000_000):
        shape = tables_for(vectors)
        a, b = bucket_codes(one, shape), bucket_codes(near, shape)
        assert (a == b).any(axis=1).mean() >= 0.92
        shares.append(np.mean([(a == np.roll(a, k, axis=0)).mean() * shape.tables for k in range(1, 60)]))
    assert shares[0] > 3 * shares[1] > 9 * shares[2]


@pytest.mark.parametrize("operator", [near_duplicate_groups, without_repeats])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0
