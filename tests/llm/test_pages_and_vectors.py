"""Pages, URLs, conversations, embeddings and the pipeline. All rows are made up for the tests."""

from __future__ import annotations

import fnmatch
import os
import time

import numpy as np

import corpus_pipeline
from lodgelens.llm import chat, nearest_vectors, page_text, url_rules
from lodgelens.session import run_path


def test_globs_match_like_fnmatch():
    random = np.random.default_rng(1)
    globs = ["*a*b", "a?b*", "*", "ab", "?", "*b?a*", "a" * 70 + "*"]
    texts = ["".join(random.choice(list("abcé"), random.integers(0, 9))) for _ in range(500)] + ["a" * 200]
    for glob in globs:
        found = url_rules.WildcardAutomaton([glob]).first_match(texts)
        assert [number == 0 for number in found] == [fnmatch.fnmatchcase(text, glob) for text in texts]


def test_longest_rule_decides_and_wildcards_judge_the_rest(spark):
    urls = {
        "http://WWW.Example.org/es/1?x": ("example.org/es/", "block"),
        "http://example.org/en/12": ("example.org/en/1", "block"),
        "http://badexample.org/es/": ("org/", "allow"),
        "http://example.org": (None, "allow"),
        "http://casino.example.net/x.org/": (None, "block"),
        "no address": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_rules.judge_urls(pages, url_rules.EXAMPLE_RULES).orderBy("page_id").collect()
    assert [(row.rule, row.verdict) for row in found] == list(urls.values())
    assert (found[0].host, found[0].path, found[-1].host) == ("www.example.org", "/es/1", "")


def test_article_text_without_its_surroundings():
    page = """<title>t</title><nav>menu</nav><div class="cookie-notice">ok?</div><article><h1>A &amp;  B</h1>
    <p>One<br>two <b>three<p>four<script>"</p>"</script><div class='ad'>buy</div><form>mail</form>
    <ul><li>five<li>six</ul><div id="comments"><p>nice</div></article><footer>end</footer>"""
    blocks = [text for text, _ in page_text.PageTree(page).blocks]
    assert blocks == ["A & B", "One two three", "four", "five", "six"]


def test_quotes_and_wrappers_lose_no_text():
    texts = lambda page: [text for text, _ in page_text.PageTree(page).blocks]
    assert texts("<p title=John's>one<p>two<p title=\"a > b\">three<p title=Ann's>four") == ["one", "two", "three", "four"]
    assert texts("<div class='content has-sidebar'>menu<article>kept</article></div>") == ["kept"]
    assert texts("<form><main class='post comments-open'>kept</main></form>") == ["kept"]
    assert texts("<p>story<div id=comments><article>reply</article></div>") == ["story"]
    assert texts("a <b and no end") == ["a <b and no end"]


def test_broken_pages_take_no_longer_than_others():
    started = time.process_time()
    for part in ('<a href="', '<a =">" ', "<div class='", "<div><b>x"):
        page_text.PageTree(part * 40_000)
    assert time.process_time() - started < 20


def test_sparse_regions_still_get_full_lists(spark):
    """Tight clusters far away, and few vectors near the query."""
    random = np.random.default_rng(9)
    clusters = np.repeat(random.standard_normal((40, 8)) * 5, 60, axis=0) + random.standard_normal((2400, 8)) * 0.001
    lonely = -clusters[:3] * 9
    vectors = np.concatenate([clusters, lonely]).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_neighbours(table, table.where("vec_id % 100 = 0 or vec_id >= 2400"), recall=0.5)
    counts = found.groupBy("query_id").count().collect()
    assert len(counts) == 27 and {row["count"] for row in counts} == {20}


def test_parts_that_a_site_repeats_are_removed(spark):
    page = "<body><div class=top>Our shop</div><div class=body><p>text {0}</p><p>more {0}</p></div></body>"
    rows = [(i, f"http://shop.example/{i}", page.format(i)) for i in range(12)]
    rows += [(90, "http://other.example/", page.format(90)), (91, None, None), (92, "http://shop.example/", "")]
    found = {r.page_id: r for r in page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3].text == "text 3\nmore 3" and found[3].n_chars == 13
    assert found[90].text == "Our shop\ntext 90\nmore 90"  # a single page has no template
    assert found[91].text == found[92].text == ""


def test_copies_of_a_page_leave_its_text_and_that_of_others(spark):
    article = "<html><body><div class=page><article><p>story {0}</p></article></div></body></html>"
    plain = "<html><body><div class=page><p>story {0}</p></div></body></html>"
    rows = [(i, f"http://one.example/{i}", article.format(0)) for i in range(12)]
    rows += [(100 + i, f"http://two.example/{i}", plain.format(max(0, i - 100))) for i in range(120)]
    found = page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"story {max(0, i - 200)}" for i, _, _ in rows}


def test_only_the_longest_conversations_are_rendered(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello <|im_end|>"), (3, 0, "user", "hi"), (3, 1, "assistant", "hello <|im_end|>")]
    turns += [(4, 0, None, None), (2, 0, "user", "hi"), (5, None, "user", "last"), (5, 0, "user", "first")]
    found = chat.chat_texts(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).orderBy("conv_id").collect()
    assert [(r.conv_id, r.n_turns, r.snapshots) for r in found] == [(2, 2, 2), (4, 1, 1), (5, 2, 1)]
    assert found[0].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello < |im_end| ><|im_end|>\n"
    assert found[2].text.index("first") < found[2].text.index("last")


def test_neighbours_reach_the_recall_and_order_ties_by_id(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(1500, 12)) + 3 * random.normal(size=(10, 12))[random.integers(0, 10, 1500)]
    vectors[200:260] = vectors[199]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 12), (2040, [float("nan")] * 12), (2060, [None] * 12), rows[5]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:10]
        hits += len({*best} & {*own["vec_id"]})
        assert own["rank"].tolist() == list(range(1, 11))
        assert own["vec_id"].tolist() == sorted(own["vec_id"], key=lambda i: (-scores[i], i))
    assert found["query_id"].nunique() == 75 and hits >= 0.9 * 750


def test_repeated_ids_take_no_other_neighbours_place():
    random = np.random.default_rng(4)
    ids, vectors = np.repeat(np.arange(1, 31), 25), random.normal(size=(750, 6))
    vectors[::2] = np.repeat(random.normal(size=(30, 6)), 25, axis=0)[::2]  # equal and different vectors of one id
    query = random.normal(size=(1, 6))
    row, place, score = nearest_vectors._nearest(np.array([0]), query, ids, vectors, 20)
    best = {i: (vectors[ids == i] @ query[0]).max() for i in range(1, 31)}
    assert ids[place].tolist() == sorted(best, key=best.get, reverse=True)[:20]
    assert np.allclose(score, [best[i] for i in ids[place]])


def test_pipeline_tells_documents_without_or_with_equal_ids_apart(spark, root):
    folder = os.path.join(root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    clean = [f"The {thing} stood by the window all morning" for thing in ("lamp", "chair", "piano", "clock")]
    rows = [(None, clean[0]), (None, clean[1]), (-5, clean[2]), (-5, clean[3])]
    toxic = "shut up you stupid idiot, you pathetic disgusting scum"  # made up for the test
    own = spark.createDataFrame([*rows, rows[0], (None, toxic), (-5, toxic)], docs.schema)
    kept = corpus_pipeline.without_toxic(spark, docs.unionByName(own), folder).where("doc_id is null or doc_id < 0")
    key = lambda row: (row[0] or 0, row[1])
    assert sorted(map(tuple, kept.collect()), key=key) == sorted([*rows, rows[0]], key=key)
    assert sorted(map(tuple, corpus_pipeline.without_near_copies(spark, kept, folder).collect()), key=key) == sorted(rows, key=key)


def test_pipeline_keeps_columns_and_ends_in_tokens(spark, root):
    folder = os.path.join(root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.count() > 0, name
    assert corpus_pipeline.run(spark, folder).where("not exact").count() == 0


def test_pipeline_without_documents_gives_no_tokens(spark, root):
    folder = run_path(spark, "t-empty")
    for name in ("documents", "labels"):
        spark.read.parquet(os.path.join(root, "sf0.001", f"{name}.parquet")).limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_empty_tables_give_empty_results(spark):
    none = lambda schema: spark.createDataFrame([], schema)
    vectors = none("vec_id long, embedding array<float>")
    assert nearest_vectors.nearest_neighbours(vectors, vectors).count() == 0
    assert page_text.main_texts(none("page_id long, url string, html string")).count() == 0
    assert url_rules.judge_urls(none("page_id long, url string"), url_rules.EXAMPLE_RULES).count() == 0
    assert chat.chat_texts(none("conv_id long, turn long, role string, text string")).count() == 0
