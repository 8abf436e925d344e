"""Packing, sharding, decontamination, page texts, classifiers and the language model on small made-up rows."""

from __future__ import annotations

import itertools
import math
import os
import random
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from attrsync.llm.decontamination import benchmark_overlaps
from attrsync.llm.html_text import Node, main_text
from attrsync.llm.language_model import _frequent_words, _hashed, count_words, fit_language_model, score_texts
from attrsync.llm.packing import WordTokens, pack_documents, plan_packing
from attrsync.llm.quality import HASH_BITS, FollowTheLeader, fit_quality, ngram_buckets, quality
from attrsync.llm.sharding import shard_by_bytes, smallest_cuts
from attrsync.llm.toxicity import fit_toxicity, maximal_segments, toxicity

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def _words(rnd, n):
    return [rnd.choice("abcdefgh") + rnd.choice(["an", "or", "ist"]) + str(rnd.randrange(90)) for _ in range(n)]


def test_plan_equals_best_fit_decreasing_one_by_one():
    rnd = random.Random(0)
    for _ in range(200):
        capacity = rnd.randrange(3, 30)
        lengths = [rnd.randrange(1, capacity + 1) for _ in range(rnd.randrange(40))]
        rooms: list[int] = []
        for length in sorted(lengths, reverse=True):
            fitting = [i for i, room in enumerate(rooms) if room >= length]
            best = min(fitting, key=rooms.__getitem__, default=None)
            if best is None:
                rooms.append(capacity - length)
            else:
                rooms[best] -= length
        used = Counter()
        for p in plan_packing(Counter(lengths), capacity):
            for k in range(p.count):
                used[p.sequence + k // p.per_sequence] += p.length
        assert sorted(used.values()) == sorted(capacity - room for room in rooms)


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    rnd = random.Random(2)
    texts = [" ".join(_words(rnd, n)) for n in (0, 1, 5, 40, 300, 300)] + [None, "it's \u00c9t\u00e9\u00a0x, <|endoftext|>"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = pack_documents(rows, TOKENIZER, capacity=64).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        assert pieces[pieces.doc_id == i].length.sum() == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        assert sequence.length.sum() <= 64
    assert pack_documents(rows.limit(0), TOKENIZER).count() == 0


def test_letters_with_any_punctuation_behind_need_no_splitting():
    from tokenizers import Tokenizer

    words = ["plain", "UPPER,", "\u00c9t\u00e9.###", "bar%%%", "x'", "a_-", "don't", "<|endoftext|>", "3rd", "(so)", "\u4e2d."]
    tokenizer, tokens = Tokenizer.from_file(TOKENIZER), WordTokens(TOKENIZER)
    expected = [np.array(tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words]
    assert [tokens[w.encode()] for w in words] == expected
    tokens.clear()
    tokens.tokenizer = None  # the slow way is closed
    assert [tokens[w.encode()] for w in words[:6]] == expected[:6]


def test_cuts_are_minimax():
    rnd = random.Random(4)
    for _ in range(100):
        sizes = [rnd.randrange(1, 20) for _ in range(rnd.randrange(1, 9))]
        cuts = [0, *smallest_cuts(sizes, 3), len(sizes)]
        largest = max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:]))
        best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(len(sizes) + 1) for b in range(a, len(sizes) + 1))
        assert largest == best


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(spark):
    texts = ["same"] * 40 + [None, ""] + [f"text {i}" * (i % 9) for i in range(200)]
    rows = shard_by_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=4).toPandas()
    assert rows["size"].sum() == sum(len(t or "") + 8 for t in texts)
    assert rows.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert shard_by_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passages_are_found_with_replaced_words(spark):
    rnd = random.Random(5)
    items = [_words(rnd, 30) for _ in range(6)]
    changed = [w if k % 10 != 4 else "other" for k, w in enumerate(items[1])]
    texts = [_words(rnd, 50) + items[0] + ["end"], changed, _words(rnd, 9) + items[2][8:22], _words(rnd, 80), items[3][:6]]
    rows = [(i, " ".join(t), 1) for i, t in enumerate(texts)] + [(9, None, 1), (10, "", 1), (None, "x", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame([(i, " ".join(t).upper()) for i, t in enumerate(items)] + [(7, None), (8, "a b"), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in benchmark_overlaps(documents, benchmark).collect()}
    assert found == {(0, 0, 50), (1, 1, 0), (2, 2, 1)}


def test_every_allowed_replacement_is_found_in_items_of_any_length(spark):
    """Items of 1 to 16 made-up words, with as many words replaced as may be, or one more, against a sliding window."""
    rnd = random.Random(12)
    items = {n: [f"w{n}x{k}" for k in range(n)] for n in range(1, 17)}
    texts = []
    for n, words in items.items():
        allowed = min(n, 13) - math.ceil(min(n, 13) * 0.8)
        for places in [*itertools.combinations(range(min(n, 13)), allowed), tuple(range(allowed + 1))][-60:]:
            texts.append(_words(rnd, rnd.randrange(4)) + ["other" if k in places else w for k, w in enumerate(words)] + _words(rnd, 2))

    def holds(text: list[str], item: list[str]) -> bool:
        window = min(len(item), 13)
        for first in range(-len(item) + 1, len(text)):
            same = [0 <= first + k < len(text) and text[first + k] == word for k, word in enumerate(item)]
            if any(sum(same[i : i + window]) >= math.ceil(window * 0.8) for i in range(len(item) - window + 1)):
                return True
        return False

    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] * 2, "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()] * 2, "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in benchmark_overlaps(documents, benchmark).collect()]
    assert sorted(found) == [(i, n) for i, text in enumerate(texts) for n, item in items.items() if holds(text, item)]
    for left, right in ((documents.limit(0), benchmark), (documents, benchmark.limit(0))):
        assert benchmark_overlaps(left, right).count() == 0


def test_main_text_of_a_page():
    page = """<html><head><title>No</title></head><body><nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1>
    <p>One <b>two</b>\n three<p>Four, five &eacute;.</p><ul><li>six<li>seven</ul></article><div class="comments"><p>Nice!</p></div>
    <footer>&copy;</footer><script>"</p>"</script></body>"""
    assert main_text(page) == "A & B\nOne two three\nFour, five \u00e9.\nsix\nseven"
    assert main_text("") == "" and main_text("<nav>x</nav>") == ""


def test_blocks_of_links_inside_the_article_stay():
    """A made-up page: its headline, a paragraph and its references are links, and so is a list beside the article."""
    prose = "".join(f"<p>Paragraph {i} tells a good deal about mills and the rivers that drive them.</p>" for i in range(4))
    linked = '<p>See <a href="/m">the long list of all mills</a></p><ol><li><a href="/1">First source</a><li><a href="/2">Second source</a></ol>'
    beside = '<div><ul><li><a href="/x">Elsewhere</a><li><a href="/y">Somewhere</a></ul></div>'
    tail = ["See the long list of all mills", "First source", "Second source"]
    for start, end in (("<article>", "</article>"), ("<div>", "</div>"), ("<main><div>", "</div></main>")):
        text = main_text(f'<body>{beside}{start}<h1><a href="/">Mills</a></h1>{prose}{linked}{end}</body>').split("\n")
        assert text[0] == "Mills" and text[-3:] == tail and len(text) == 8
    one = "A single paragraph about mills and the rivers that drive them."
    assert main_text(f'<body>{beside}<article><h1><a href="/">Mills</a></h1><p>{one}</p></article></body>') == f"Mills\n{one}"
    assert main_text(f'<body><div><h1><a href="/">Mills</a></h1><div>{prose}</div></div></body>').startswith("Mills\n")


def test_density_alone_finds_an_article_without_telling_tags_or_names(monkeypatch):
    """Made-up pages of plain divisions: opening hours and an imprint beside the article, none of them links."""
    prose = "".join(f"<p>Paragraph {i} tells a good deal about mills and the rivers that drive them.</p>" for i in range(4))
    hours = "<ul><li>Mon 9-5</li><li>Tue 9-5</li><li>Wed 9-5</li></ul><p>Ring twice</p>"
    imprint = "<div><span>Imprint</span> <span>Terms</span> <span>2024</span></div>"
    pages = [
        f"<body><div>{hours}</div><div>{prose}</div>{imprint}</body>",
        f"<body><div><div>{hours}</div><div>{prose}</div>{imprint}</div></body>",
        f"<body><div><div>{hours}</div><div><div><h1>Mills</h1><div>{prose}</div></div></div></div>{imprint}</body>",
        f"<table><tr><td>{hours}</td><td>{prose}</td></tr></table>{imprint}",
    ]
    expected = [f"Paragraph {i} tells a good deal about mills and the rivers that drive them." for i in range(4)]
    assert [[line for line in main_text(page).split("\n") if line != "Mills"] for page in pages] == [expected] * 4
    assert main_text(pages[2]).startswith("Mills\n")
    monkeypatch.setattr(Node, "density", lambda node, page_links: 1.0)
    assert all("Mon 9-5" in main_text(page) for page in pages)


def test_names_drop_whole_parts_and_never_the_article():
    """Made-up pages whose wrappers and headings have names that merely contain, or wrongly are, those of other parts."""
    prose = "".join(f"<p>Paragraph {i} tells a good deal about mills and the rivers that drive them.</p>" for i in range(4))
    heads = '<h2 id="related-work">Related work</h2><h2 id="comments">Comments</h2><div class="notice-of-method"><p>A note on the method.</p></div>'
    remarks = '<div id="comments"><article class="comment"><p>' + "I liked this page about mills a lot. " * 40 + "</p></article></div>"
    for name in ("has-sidebar", "sidebar", "page widget"):
        for start, end in (("<article>", "</article>"), ("<main>", "</main>"), ("<div>", "</div>")):
            page = f'<body><div class="{name}">{start}{heads}{prose}{end}<div class="ad">Buy mills!</div></div>{remarks}</body>'
            text = main_text(page).split("\n")
            assert text[:3] == ["Related work", "Comments", "A note on the method."] and len(text) == 7, (name, start, text)


def test_forms_and_broken_markup_lose_no_article():
    """Made-up pages: an article inside a form, a form beside one, a stray apostrophe, and tags that never end."""
    prose = "".join(f"<p>Paragraph {i} tells a good deal about mills and the rivers that drive them.</p>" for i in range(4))
    for start, end in (("<article>", "</article>"), ("<div>", "</div>")):
        inside = f'<body><form action="/">{start}{prose}{end}<input name="q"></form><footer>Imprint</footer></body>'
        beside = f'<body><form><label>Search all mills</label><input></form>{start}{prose}{end}</body>'
        assert main_text(inside).count("\n") == main_text(beside).count("\n") == 3
    assert main_text(f"<article><p title=don't>One</p>{prose}<p title='a>b'>Two's</p></article>").startswith("One\nPara")
    started = time.perf_counter()
    for unit in ("<b ", '<a b="', "<a =", "</"):
        main_text(f"<p>x</p>{unit * 100_000}")
    assert time.perf_counter() - started < 30


def test_segments_join_only_across_short_gaps():
    assert np.allclose(maximal_segments([0, 2, 500], [3.0, 3.0, 3.0], gap_cost=0.1), [5.9, 3.0])
    assert maximal_segments([], []) == []


def test_classifiers_tell_held_out_documents_apart(spark):
    """Made-up documents: insults are invented words with one stem; bad quality is shouting."""
    rnd = random.Random(6)
    rows, labels = [], []
    for i in range(600):
        words, toxic, good = _words(rnd, rnd.randrange(20, 200)), int(i % 4 == 0), int(i % 3 != 0)
        if toxic:
            for _ in range(5):
                words[rnd.randrange(len(words))] = "zuggle" + rnd.choice(["", "d", "s", "ton"])
        rows.append((i, " ".join(words) if good else "!! ".join(words).upper()))
        labels.append((i, good, toxic))
    documents = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    table = spark.createDataFrame(labels + [(900, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    training = F.col("doc_id") % 5 != 0
    model, weights = fit_toxicity(documents, table, training), fit_quality(documents, table, training)
    scored = documents.select("doc_id", toxicity(model, F.col("text")).alias("t"), quality(weights, F.col("text")).alias("q")).toPandas()
    assert scored[["t", "q"]].notna().all().all()
    held = scored[(scored.doc_id % 5 == 0) & (scored.doc_id < 600)]
    assert ((held.t >= 0.3) == (held.doc_id % 4 == 0)).mean() > 0.95
    assert ((held.q >= 0.3) == (held.doc_id % 3 != 0)).mean() > 0.95


def test_nothing_is_toxic_without_usable_labels(spark):
    """Made-up documents of which none, or a handful, have a label."""
    documents = spark.createDataFrame([(i, f"text {i} zuggle") for i in range(60)] + [(60, None)], "doc_id long, text string")
    for labels in ([], [(i, None) for i in range(60)], [(i, 1) for i in range(4)], [(i, i % 2) for i in range(8)]):
        table = spark.createDataFrame(labels, "doc_id long, toxic int")
        model = fit_toxicity(documents, table, F.lit(True))
        assert documents.where(toxicity(model, F.col("text")) >= 0.3).count() == 0


def test_frequent_words_never_exceed_the_limit(spark):
    counts = spark.createDataFrame([(w, n, 0) for w, n in enumerate([1] * 20 + [2] * 5 + [70, 70, 900])], "word long, n long, ending long")
    for limit, expected in ((100, 28), (10, 8), (7, 3), (2, 1), (0, 0)):
        assert _frequent_words(counts, limit).count() == expected
    assert _frequent_words(counts.limit(0), 5).count() == 0


def test_language_model_counts_exactly_and_beats_word_frequencies(spark):
    rnd = random.Random(8)
    texts = ["The cat sat on the mat and the dog ran to the tree " * rnd.randrange(1, 5) + rnd.choice("xyz") for _ in range(80)] + [None, "", "unseen"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_language_model(documents.where("doc_id < 60"))
    got = {r.doc_id: r for r in score_texts(documents, model).collect()}
    tokens = [(t or "").lower().split() + [None] for t in texts]
    counts = Counter(w for t in tokens[:60] for w in t)
    total = counts.total() + 0.5 * (len(counts) + 1)
    for i, words in enumerate(tokens):
        assert got[i].n_tokens == len(words) and got[i].n_known == sum(counts[w] > 0 for w in words)
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 0.5) / total) for w in words), abs_tol=1e-6)
    assert sum(got[i].score for i in range(60, 80)) > sum(got[i].base_score for i in range(60, 80))


def test_language_model_scores_are_normalised_and_equal_a_direct_calculation(spark):
    texts = ["red cat sat on red mat", "blue dog ran to blue tree", "red dog sat", None, "blue cat unseen ran"] * 8
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_language_model(documents.where("doc_id % 5 < 4"))
    corpus, vectors = model.corpus, model.neighbours
    logits = vectors.before.astype(float) @ vectors.after.T + vectors.bias
    after = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    class_of = dict(zip(corpus.keys.tolist(), corpus.key_classes.tolist()))
    counts = Counter(w for t in texts[:4] * 8 for w in (t or "").split())
    assert corpus.own_words == len(counts) == len(class_of)
    assert np.allclose(sorted(model.mass[1 : 1 + corpus.own_words]), sorted(n + 0.5 for n in counts.values()))

    def word_class(word):
        _, _, words, ending, _ = next(_hashed([word.encode()]))
        return class_of.get(int(words[0]), 1 + corpus.own_words + int(ending[0]) % corpus.ending_classes)

    got = {r.doc_id: r.score for r in score_texts(documents, model).collect()}
    for i, text in enumerate(texts[:5]):
        expected, before = 0.0, 0
        for word in [*(text or "").split(), None]:
            own = word_class(word) if word else 0
            n = counts[word] if word else 32
            expected += math.log10(after[before, own] * (n + 0.5) / model.mass[own])
            before = own
        assert math.isclose(got[i], expected, abs_tol=1e-3)


def test_language_model_learns_more_words_from_a_larger_vocabulary(spark):
    learnt = []
    for words in (2000, 20000):
        rows = [(i, " ".join(f"w{j}" for j in range(i, words, 20))) for i in range(20)]
        learnt.append(count_words(spark.createDataFrame(rows, "doc_id long, text string"))[1].own_words)
    assert 1000 < learnt[0] < 0.75 * learnt[1]


def test_language_model_of_nothing(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    model = fit_language_model(nothing)
    assert score_texts(nothing, model).count() == 0
    twice = spark.createDataFrame([(1, "a b"), (1, None), (None, "c")], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(twice, model).collect()}
    assert got[1].n_tokens == 4 and got[None].n_tokens == 2 and got[1].n_known == 0
    assert all(math.isfinite(r.score) and math.isfinite(r.base_score) for r in got.values())


def test_segments_equal_repeated_search_for_the_best_stretch():
    def best_first(values):
        sums = [(sum(values[i:j]), i, j) for i in range(len(values)) for j in range(i + 1, len(values) + 1)]
        top, i, j = max(sums, default=(0, 0, 0))
        return [*best_first(values[:i]), top, *best_first(values[j:])] if top > 0 else []

    rnd = random.Random(11)
    for _ in range(300):
        values = [rnd.uniform(0.1, 4) if rnd.random() < 0.4 else -0.7 for _ in range(rnd.randrange(25))]
        places = [i for i, value in enumerate(values) if value > 0]
        got = maximal_segments(places, [values[i] for i in places], gap_cost=0.7)
        assert np.allclose(got, best_first(values))


def test_quality_updates_equal_the_rule_weight_by_weight():
    rnd = random.Random(12)
    model = FollowTheLeader(20)
    z, n = [0.0] * 20, [0.0] * 20

    def weight(i):
        if abs(z[i]) <= model.l1:
            return 0.0
        return -(z[i] - math.copysign(model.l1, z[i])) / ((1 + math.sqrt(n[i])) / model.rate + model.l2)

    for _ in range(300):
        at = sorted(rnd.sample(range(20), rnd.randrange(1, 8)))
        values, label = [rnd.uniform(0, 2) for _ in at], int(at[0] < 4)
        old = [weight(i) for i in at]
        error = 1 / (1 + math.exp(-sum(w * v for w, v in zip(old, values)))) - label
        for i, w, v in zip(at, old, values):
            step = (math.sqrt(n[i] + (error * v) ** 2) - math.sqrt(n[i])) / model.rate
            z[i] += error * v - step * w
            n[i] += (error * v) ** 2
        model.learn(np.array(at), np.array(values), label)
    assert np.allclose(model.weights(), [weight(i) for i in range(20)])


def test_quality_scores_equal_a_sum_over_ngrams(spark):
    weights = np.random.default_rng(5).normal(0, 1, (1 << HASH_BITS) + 1)
    texts = ["One two two THREE 4.", "", None, "x", "long " * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.p for r in rows.select("doc_id", quality(weights, F.col("text")).alias("p")).orderBy("doc_id").collect()]
    for text, p in zip(texts, got):
        buckets, _ = ngram_buckets([(text or "").encode()])
        total = sum(weights[b] for b in buckets.ravel().tolist()) * 10 / max(len((text or "").split()), 1)
        assert math.isclose(p, 1 / (1 + math.exp(-max(min(total + weights[-1], 30), -30))), rel_tol=1e-3)


def test_articles_come_back_from_pages_built_around_them():
    rnd = random.Random(13)
    for _ in range(60):
        blocks = [" ".join(_words(rnd, rnd.randrange(25, 60))) for _ in range(rnd.randrange(3, 9))]
        body = "".join(f"<{t}>{b.replace(' ', chr(10) + '  ', 3)} &amp; more</{t}>" for b in blocks for t in [rnd.choice(["p", "div"])])
        links = "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in _words(rnd, rnd.randrange(3, 12)))
        wrap = rnd.choice(["<div>{}</div>", "<article>{}</article>", "<div><section>{}</section></div>"])
        page = f"<html><head><title>t</title><style>p {{}}</style></head><body><nav><ul>{links}</ul></nav>{wrap.format(body)}<script>var a = '<p>no</p>';</script><footer>Imprint {links}</footer></body></html>"
        assert main_text(page) == "\n".join(b + " & more" for b in blocks)
