"""The corpus operators against plain versions, on small made-up rows with odd ones among them."""

import os
import random

import numpy as np
import pytest

from threadsense.llm import (components, decontamination, lattice, licenses, main_text, near_copies, token_counts, topk, toxicity,
                             url_templates, word_bpe)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
TEXT = "doc_id long, text string, score string, id string, label int"  # further columns whose names the operators use inside


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices(["th", "er", "on", "an", "é", "in", "ou", "st"], k=pick.randint(1, 4))) for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame([(k, t, "x", "y", 3) for k, t in enumerate(texts)], TEXT)


ODD = [None, "", " \n\t ", "one", "Σ ÉÅ 漢字 😀 \x00 \x85", "a" * 5000, " ".join(words(1, 4000)), "same text here", "same text here",
       "<|endoftext|> it's  3,14\r\n", "▁ under  score ▁"]


def test_token_counts_equal_the_library(spark):
    import sentencepiece
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(table(spark, ODD), path).collect()}
    assert got == {k: (len((t or "").encode()), len(library.encode(t or ""))) for k, t in enumerate(ODD)}


def test_bpe_round_trip_equals_the_library(spark):
    from tokenizers import Tokenizer
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    for r in word_bpe.encode_and_decode(table(spark, ODD), path).collect():
        ids = library.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_lattice_sums_all_segmentations():
    weights = {b" a": .3, b" ab": .1, b"a": .1, b"b": .2, b"ab": .2, b" ": .1}
    whole = lambda s: 1.0 if not s else sum(weights.get(s[:k], 0) * whole(s[k:]) for k in range(1, len(s) + 1))
    grid = lattice.Lattice(weights)
    tried = [b"a", b"ab", b"abab", b"bba", b"ab" * 40]
    assert np.allclose(grid.log_probability(tried[:4]), [np.log(whole(b" " + w)) for w in tried[:4]])
    assert np.isfinite(grid.log_probability(tried)).all()


def test_lattice_learns_from_long_words():
    grid = lattice.Lattice({b" a": .3, b" ab": .1, b"a": .1, b"b": .2, b"ab": .2, b" ": .1})
    for n in (10, 40, 3000):
        counts = grid.expected_counts([b"ab" * n])
        assert np.isclose(sum(c * len(p) for c, p in zip(counts, grid.pieces, strict=True)), 2 * n + 1)
    one = np.zeros(len(grid.pieces) + 1)
    grid._count_long(b" " + b"ab" * 40, one)
    assert np.allclose(one[:-1], grid.expected_counts([b"ab" * 40]))


def test_lattice_scores(spark):
    texts = [*ODD, *(" ".join(words(k, 50)) for k in range(20))]
    rows = lattice.score_texts(table(spark, texts), f"{TOKENIZERS}/piece_bpe_32k.model", trained="doc_id % 3 <> 0").collect()
    train = [w for k, t in enumerate(texts) if k % 3 for w in [*(t or "").encode().lower().split(), None]]
    n, v = len(train), len(set(train))
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        own = [*(texts[r.doc_id] or "").encode().lower().split(), None]
        assert (r.n_tokens, r.train_tokens, r.n_known) == (len(own), n, sum(w in train for w in own))
        assert r.base_score == pytest.approx(sum(np.log10((train.count(w) + 1) / (n + v + 1)) for w in own))
        assert r.score < 0 and np.isfinite(r.score)


def test_top_products_equal_brute_force(spark):
    pick = np.random.default_rng(2)
    rows = [(k, pick.integers(-3, 4, 40).astype(float).tolist() if k % 7 else [0.5] * 40) for k in range(120)]
    rows += [(200, None), (250, [None] * 40), (300, [float("nan")] * 40), (350, []), (400, [1.0, 2.0])]
    got = topk.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 50 = 0", k=4)
    good = {k: np.floor(256 * np.array(v)).astype(int) for k, v in rows[:120]}
    expected = set()
    for q in (0, 50, 100):
        best = sorted((-int(good[q] @ v), k) for k, v in good.items() if k != q)[:4]
        expected |= {(q, rank, k, -s) for rank, (s, k) in enumerate(best, 1)}
    assert set(map(tuple, got.collect())) == expected


def test_urls(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    urls = [None, "", "no scheme", "http://A.Example.com/en/1?x=/fr/", "https://www.example.com/en/2#a", "http://x.org", "http://notexample.com/en/"]
    urls += [f"http://bad.example.com/en/{k}" for k in range(60)] + [f"http://shop.org/item/name-{chr(97 + k % 26)}{k}" for k in range(60)]
    rows = {r.page_id: r for r in url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert len(rows) == len(urls)
    assert [(rows[k].host, rows[k].path, rows[k].rule, rows[k].verdict) for k in range(7)] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/2", "www.example.com/en/", "allow"), ("x.org", "", None, "allow"), ("notexample.com", "/en/", "com/", "allow")]
    assert rows[10].template == "/en/*" and rows[10].purity > 0.9
    assert rows[80].template == "/item/*"


def test_deep_folders_are_judged_apart(spark):
    folder = "http://x.org/a/b/c/d/e/"
    urls = [f"{folder}bad/{k}" for k in range(60)] + [f"{folder}good/{k}" for k in range(30)]
    rows = url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), {"x.org/a/b/c/d/e/bad/": "block"}).collect()
    assert {(r.page_id < 60, r.template, r.verdict) for r in rows} == {
        (True, "/a/b/c/d/e/bad/*", "block"), (False, "/a/b/c/d/e/good/*", "allow")}


def test_templates_equal_those_of_a_walk_by_single_segments(spark):
    pick = random.Random(4)
    paths = {tuple(pick.choice("abcdefgh"[:pick.choice([1, 2, 8])]) for _ in range(pick.randint(1, 7))) for _ in range(400)}
    paths |= {("trap",) * k for k in range(1, 200)}
    urls = {path: pick.randint(1, 4) for path in sorted(paths)}
    templates = dict.fromkeys(urls, ())
    for depth in range(200):
        below = {}
        for path in urls:
            if len(path) > depth:
                values = below.setdefault(templates[path], {})
                values[path[depth]] = values.get(path[depth], 0) + urls[path]
        for path in urls:
            if len(path) > depth:
                values = below[templates[path]]
                named = values[path[depth]] >= 8 or sum(n < 8 for n in values.values()) <= 3
                templates[path] += (path[depth] if named else "*",)
    shapes = spark.createDataFrame([("x.org", list(path), n, n, 0) for path, n in urls.items()],
                                   "host string, segments array<string>, urls long, labelled long, blocked long")
    got = {tuple(r.segments): r.template for r in url_templates.learn_templates(shapes, min_urls=8, few_values=3).collect()}
    assert got == {path: "/" + "/".join(template) for path, template in templates.items()}
    assert any("*" in template for template in got.values())


def test_licences(spark):
    texts = ["x Licensed under CC BY-NC 4.0.", "Released under the MIT License.", "licensed under the GNU Affero General Public License, version 3",
             "licensed under the terms", "All rights  reserved. ALL RIGHTS RESERVED", None, ""]
    rows = {r.doc_id: [(m.first_word, m.end_word, m.label, m.phrase) for m in r.matches] for r in licenses.scan_licenses(table(spark, texts)).collect()}
    assert rows == {0: [(1, 6, "cc-by", False), (3, 5, "cc-by", True)], 1: [(0, 5, "mit", False)],
                    2: [(0, 10, "gpl", False), (5, 8, "gpl", True)], 3: [],
                    4: [(0, 3, "reserved", True), (3, 6, "reserved", True)], 5: [], 6: []}


def assert_near_copies(spark, texts):
    """The components are those of all pairs."""
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    least = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b in range(a):
                if x and 100 * len(x & sets[b]) >= 80 * len(x | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_components(table(spark, texts)).collect()}
    assert got == {k: (len(s), least[k]) for k, s in enumerate(sets)}


def test_near_copies_equal_brute_force(spark):
    texts = list(ODD)
    for group in range(6):  # copies with some words changed, and copies of these
        base = words(100 + group, 90)
        for k in range(14):
            own = list(base)
            for at in random.Random(group * 50 + k).sample(range(90), k % 6):
                own[at] = f"new{k}"
            texts.append(" ".join(own))
            if k % 5 == 4:
                base = own
    for k in range(4):  # two near copies, and a long text that holds one of them whole
        part = words(300 + k, 80)
        texts += [" ".join(part), " ".join(["changed", *part[1:]]), " ".join(part + words(400 + k, 60))]
    assert_near_copies(spark, texts)


def test_near_copies_among_excerpts_and_collections(spark):
    articles = [words(1008 + k, 200) for k in range(2)]
    texts = [" ".join(articles[0] + articles[1])]
    for article in articles:  # its near copies share their passages with the halves and with the collection
        texts += [" ".join([*article[:k], "changed", *article[k + 1:]]) for k in (113, 87)]
        texts += [" ".join(article[:130]), " ".join(article[70:])]
    assert_near_copies(spark, texts)


def test_components(spark):
    edges = [(1, 2), (2, 3), (9, 8), (8, 7), (3, 20), (5, 5)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.root for r in got.collect()} == {1: 1, 2: 1, 3: 1, 20: 1, 7: 7, 8: 7, 9: 7}


def test_toxicity_on_held_out_texts(spark):
    # made-up labels: texts with the invented insult "grumbak" are toxic
    texts = [" ".join(words(k, 40)) + (" you grumbak" if k % 3 == 0 else "") for k in range(600)]
    rows = spark.createDataFrame([(k, t, int(k % 3 == 0)) for k, t in enumerate(texts)], "id long, text string, label int")
    model = toxicity.fit(rows.where("id < 400"))
    scores = {r.doc_id: r.score for r in toxicity.score(table(spark, texts + ODD), model).collect()}
    assert all((scores[k] >= 0.5) == (k % 3 == 0) for k in range(400, 600))
    assert all(0 <= s < 0.5 for k, s in scores.items() if k >= 600)
    assert toxicity.fit(rows.where("id < 0")) in ({}, {-1: 0.0})


def test_benchmark_passages(spark):
    items = [" ".join(words(500 + k, 20 + k)) for k in range(30)]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "too short")], "item_id long, text string")
    clean = [" ".join(words(900 + k, 200)) for k in range(20)]
    changed = items[29].split()
    changed[0] = "other"
    texts = [*clean, clean[0] + " " + items[3].upper().replace("É", "é") + "! " + clean[1], items[7], " ".join(changed), *ODD]
    got = {(r.doc_id, r.item_id): (round(r.similarity, 2), r.first_word)
           for r in decontamination.find_benchmark_passages(table(spark, texts), benchmark).collect()}
    assert set(got) == {(20, 3), (21, 7), (22, 29)}
    assert got[20, 3] == (1.0, 200) and got[21, 7] == (1.0, 0) and 0.8 <= got[22, 29][0] < 1
    kept = decontamination.without_benchmark_passages(table(spark, texts), benchmark)
    assert kept.columns == ["doc_id", "text", "score", "id", "label"]
    assert sorted(r.doc_id for r in kept.collect()) == [k for k in range(len(texts)) if k not in (20, 21, 22)]


def test_texts_shorter_than_a_benchmark_item():
    for n in range(15, 60):
        item = words(2000 + n, n)
        index = decontamination.ItemIndex([(n, " ".join(item).encode())])
        found, other = index.search([" ".join(item[:-1]).encode(), " ".join(item[:n // 2]).encode()], 0.8)
        assert [x["item_id"] for x in found] == [n] and not other


def test_only_items_that_a_text_can_hold_are_looked_for(monkeypatch):
    phrase = words(3000, 8)  # stands in every item; each item has a length of its own
    items = [" ".join(words(3001 + k, 10 + k) + phrase + words(3101 + k, 10)) for k in range(20)]
    index = decontamination.ItemIndex([*((k, item.encode()) for k, item in enumerate(items)), (20, items[5].encode())])
    sizes, codes = [], index._window_codes
    monkeypatch.setattr(index, "_window_codes", lambda grams, size: sizes.append(size) or codes(grams, size))
    around = " ".join(words(3200, 50))
    texts = [f"{around} {' '.join(phrase)} {around}", f"{around} {items[5]} {around}", "", f"{around} {items[5]} {around}"]
    found = [[(x["item_id"], x["similarity"], x["first_word"]) for x in one] for one in index.search([t.encode() for t in texts], 0.8)]
    assert found == [[], [(5, 1.0, 50), (20, 1.0, 50)], [], [(5, 1.0, 50), (20, 1.0, 50)]]
    assert set(sizes) == {len(items[5].split()) - 4}


def test_main_text(spark):
    page = ("<html><head><title>t</title></head><body><nav><ul><li><a href='/'>Home</a><li><a href='/b'>News</a></ul></nav>"
            "<div class='cookie-notice'><p>We use cookies.</p></div><{0}><h1>Title {1}</h1><p>First  part &amp; more,\nwith words.<br>Next."
            "<p>Second part, <b>bold</b> too.<script>var a='</p>';</script></{0}><section id='comments'><p>Nice, really!</p></section>"
            "<footer>&copy; Somebody</footer></body></html>")
    pages = spark.createDataFrame([*((k, page.replace("{0}", "article").replace("{1}", str(k))) for k in range(40)),
                                   (40, page.replace("{0}", "div").replace("{1}", "40")), (41, None), (42, ""), (43, "plain & simple")],
                                  "page_id long, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages, main_text.fit_trees(pages)).collect()}
    for k in (0, 39, 40):
        assert got[k] == f"Title {k}\nFirst part & more, with words. Next.\nSecond part, bold too."
    assert (got[41], got[42], got[43]) == ("", "", "plain & simple")


def test_main_text_in_wrappers_named_after_surroundings():
    text = "".join(f"<p>{' '.join(words(k, 40))}, and so on.</p>" for k in range(5))
    # made-up pages whose wrappers are named after what they hold beside the article
    pages = [f"<body class='no-sidebar'>{text}</body>", f"<body><div class='page has-sidebar'>{text}<div class='sidebar'>Aside</div></div></body>",
             f"<body><article class='post comments-open'>{text}</article><div class='comments'><p>Nice!</p></div></body>"]
    for page in pages:
        got = main_text.main_text(page, [])
        assert got.count("and so on.") == 5 and "Aside" not in got and "Nice" not in got


def test_odd_markup_does_not_stop_a_page():
    # made-up pages with marked sections that no standard knows
    text = "<p>" + " ".join(words(1, 40)) + ".</p>"
    for odd in ("<![foo[ x ]]>", "<![CDATA[ x ]]>", "<![if !IE]>", "<![endif]>"):
        assert main_text.main_text(f"<body><article>{text}{odd}{text}</article></body>", []).count(".") == 2
    for unclosed in ("<![ temp [x", "<!", "<![", "<!DOCTYPE"):
        assert main_text.main_text(f"<body><article>{text}</article></body>{unclosed}", []).count(".") == 1


def test_pipeline_keeps_one_row_of_each_group(spark, scratch):
    import corpus_pipeline
    base = words(3000, 60)
    near, other = " ".join(["changed", *base[1:]]), " ".join(words(3001, 60))
    rows = [(1, " ".join(base)), (1, " ".join(base)), (2, near), (2, other), (None, near), (None, "only this one"), (None, "only this one"), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    kept = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch)
    assert {tuple(r) for r in kept.collect()} == {(1, " ".join(base)), (2, other), (None, "only this one"), (None, None)} and kept.count() == 4


def test_pipeline_leaves_other_columns_alone(spark, scratch):
    import corpus_pipeline
    text = " ".join(words(3100, 40))
    rows = [(1, text, "a", "b", 5, "c"), (2, text, "d", "e", 6, "f"), (3, "other", "g", None, 7, "h")]
    spark.createDataFrame(rows, "doc_id long, text string, place string, file string, row int, code string").write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    assert {tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, scratch).collect()} == {rows[0], rows[2]}


def test_empty_tables(spark):
    none = spark.createDataFrame([], TEXT)
    pieces = f"{TOKENIZERS}/piece_bpe_32k.model"
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (lattice.score_texts(none, pieces), token_counts.count_tokens(none, pieces), licenses.scan_licenses(none),
                   near_copies.near_copy_components(none), decontamination.find_benchmark_passages(none, benchmark),
                   word_bpe.encode_and_decode(none, f"{TOKENIZERS}/word_bpe_49k.json"), toxicity.score(none, {}),
                   topk.top_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true"),
                   url_templates.judge_urls(spark.createDataFrame([], "page_id long, url string"), {})):
        assert result.count() == 0
    pages = spark.createDataFrame([], "page_id long, html string")
    assert main_text.extract_main_text(pages, main_text.fit_trees(pages)).count() == 0
