"""Page texts, web archives and vector search on small made-up rows."""

import hashlib
import time

import numpy as np
from pyspark.sql import functions as F

from bramble.llm import html_text, permutation_index, warc

PAGE = """<html><head><title>No</title><script>var a = "</p>";</script></head><body><header>Site</header>
<div id="main-menu"><a href=x>Home</a></div><div class="cookie-notice">We use cookies</div>
<div class="content"><h1>Title  one</h1><p>First part with <a href="y">a link</a> and caf&eacute; &lt;b&gt;.<p>Second
<b>part</b><br>goes on for long enough<div class="ad-slot">Buy now</div><ul><li>one<li>two</ul><p>End.</p></div>
<aside>Side words</aside><section class="comments"><p>Great post thanks</p></section><form>Mail</form><footer>&copy;</footer>"""


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "a < b"), (5, "<p>x<p>y"), (6, "<script>x"),
                                   (7, "<div>" * 3000 + "deep")], "page_id int, html string")
    found = {r.page_id: r.t for r in pages.select("page_id", html_text.main_text(F.col("html"), html_text.fit(pages)).alias("t")).collect()}
    assert found == {1: "Title one\n\nFirst part with a link and café <b>.\n\nSecond part goes on for long enough\n\none\n\ntwo\n\nEnd.",
                     2: "", 3: "", 4: "a < b", 5: "x\n\ny", 6: "", 7: "deep"}


def test_every_part_of_an_article_is_kept():
    body, more = "word " * 80, "again " * 25
    lead = f"<main><article><h1>Title</h1><p>The lead</p><div class=body><p>{body}</div></article></main><div>Other</div>"
    parts = f"<div><article><section><p>{body}</section><section><p>{more}</section></article></div><p>Other"
    plain = f"<div><div><p>{body}</div><div><p>{more}</div></div><footer>Other</footer>"
    found = [html_text.Page(page).text(html_text.DEFAULT_WEIGHTS) for page in (lead, parts, plain)]
    assert found == [f"Title\n\nThe lead\n\n{body.strip()}"] + [f"{body.strip()}\n\n{more.strip()}"] * 2


def test_apostrophes_open_no_attribute_value():
    page = "<article><p title=it's>Hello world here. It's me<p title='a>b' lang = \"c>d\">bye<p title=\"open>now</article>"
    assert html_text.Page(page).text(html_text.DEFAULT_WEIGHTS) == "Hello world here. It's me\n\nbye\n\nnow"


def test_things_beside_an_unmarked_article_stay_out():
    body = "word " * 80
    links = "<div class=x1><ul>" + "<li><a href=a>Other page</a>" * 5 + "</ul></div>"
    found = [html_text.Page(page).text(html_text.DEFAULT_WEIGHTS) for page in (
        f"<body><div class=rail>Some words</div><h1>Title</h1><p>{body}</body>",
        f"<body>{links}<div><h1>Title</h1></div><div><p>{body}</div><div><p>{body}</div>{links}</body>")]
    assert found == [f"Title\n\n{body.strip()}", f"Title\n\n{body.strip()}\n\n{body.strip()}"]


def test_time_grows_in_proportion_to_the_page():
    def seconds(n):
        pages = ["<div>" * n + "</b1>" * n + "word", "<div>x" * n + "</div>" * n, "<p title=\"" * n, "<p a=" * n, "</p " * n]
        start = time.process_time()
        for page in pages:
            html_text.Page(page).text(html_text.DEFAULT_WEIGHTS)
        return time.process_time() - start

    assert seconds(20_000) < 40 * max(seconds(2000), 0.01)


def test_weights_are_fitted_on_a_bounded_number_of_different_pages(spark, monkeypatch):
    monkeypatch.setattr(html_text, "TRAIN_PAGES", 50)
    sent = []
    monkeypatch.setattr(html_text, "fit_weights", lambda pages: sent.extend(pages))
    html_text.fit(spark.range(6000).select(F.when(F.col("id") < 3000, "copy").otherwise(F.col("id").cast("string")).alias("html")))
    assert 20 < len(sent) == len(set(sent)) < 100


def test_weights_follow_marked_articles():
    marked = "<nav><a>a b</a><a>c</a></nav><article><p>" + "word " * 50 + "</p></article>"
    weights = html_text.fit_weights([marked] * 3)
    assert weights["word"] > 0 > max(weights["link"], weights["tag"])
    assert html_text.fit_weights(["<p>none marked</p>"]) == html_text.DEFAULT_WEIGHTS


def test_archives_round_trip_by_byte_ranges(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 900)
    big, small = "é" * 700, "tiny"
    rows = [(1, "http://a/ü", big), (2, None, big), (9, "http://c", big), (None, "http://d", big), (3, "e", small), (4, "f", small),
            (5, "g\r\nX: y", None), (6, "h", "x" * 200_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    index = warc.write_archives(pages, scratch + "/warc")
    found = {r.page_id: r for r in warc.read_records(index, scratch + "/warc").collect()}
    for page, _, html in rows:
        payload, row = (html or "").encode(), found[page]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        again = html == big and page != 9
        assert (row.record_type, row.refers_to) == (("revisit", 9) if again else ("response", None))
        assert row.payload is None if again else bytes(row.payload) == payload
    chosen = warc.read_records(index.where("page_id in (3, 6)"), scratch + "/warc").collect()
    assert sorted(r.page_id for r in chosen) == [3, 6]


def test_search_finds_the_largest_products(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "BLOCK", 700)
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(2000, 16)) * draw.uniform(0.5, 2, (2000, 1))
    vectors[100:400] = vectors[100]  # many copies: ties go to the smaller ids
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0] * 3), (None, [1.0] * 16), (5004, [None] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = permutation_index.nearest(table, table.where("vec_id % 50 = 0"), 10).collect()
    hits = 0
    for query in range(0, 2000, 50):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in mine] == list(range(1, 11)) and all(s == scores[v] for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(np.lexsort((np.arange(2000), -scores))[:10].tolist()))
    assert hits >= 0.9 * 400
    assert permutation_index.nearest(table.limit(0), table, 3).count() == 0


def test_repeated_queries_each_get_all_neighbours(spark):
    vectors = np.random.default_rng(6).normal(size=(200, 8)).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    one = table.where("vec_id = 7")
    once = [tuple(r) for r in permutation_index.nearest(table, one, 5).collect()]
    twice = [tuple(r) for r in permutation_index.nearest(table, one.union(one), 5).collect()]
    assert len(once) == 5 and sorted(twice) == sorted(once * 2)


def test_only_the_nearest_of_all_blocks_leave_a_search(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "BLOCK", 20)
    monkeypatch.setattr(permutation_index, "QUERIES", 7)
    monkeypatch.setattr(permutation_index, "HELD", 9)
    vectors = np.random.default_rng(8).normal(size=(300, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = permutation_index.nearest(table, table.where("vec_id % 5 = 0"), 4)
    # Matches are ranked where they are found, instead of meeting those of other blocks in a later shuffle.
    assert "Window" not in found._jdf.queryExecution().toString()
    expected = []
    for query in range(0, 300, 5):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        expected += [(query, rank, int(i)) for rank, i in enumerate(np.lexsort((np.arange(300), -scores))[:4], 1)]
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found.collect()) == expected
