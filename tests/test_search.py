from bramble.operators import search


def test_searches_find_pages_that_hold_all_words(spark, scratch):
    pages = spark.createDataFrame([
        (" One ", "Naïve caf\u00e9 in 東京, route66"), ("One", "second line: ÉTÉ"), ("Two", "naïve-café"), ("Three", "NAÏVE 66"),
        ("Four", None), ("", "naïve"), ("Two", "naïve-café")], "title string, text string")
    ranks = spark.createDataFrame([("One", 0.2), ("Three", 0.2 + 1e-12), ("Two", 0.5)], "page string, rank double")
    search.write_word_index(pages, ranks, f"{scratch}/index")
    asked = ["naïve", "café NAÏVE café", "été one 東京", "route", "four", "--", "naïve"]
    found = {}
    for r in search.search(spark, f"{scratch}/index", asked, k=3).orderBy("search", "position").collect():
        found.setdefault(r.search, []).append((r.page, r.rank))
    assert found == {"naïve": [("Two", 0.5), ("One", 0.2), ("Three", 0.2 + 1e-12)], "café NAÏVE café": [("Two", 0.5), ("One", 0.2)],
                     "été one 東京": [("One", 0.2)], "four": [("Four", 0.15)]}
    assert search.search(spark, f"{scratch}/index", []).isEmpty()


def test_large_dumps_are_indexed_by_more_tasks(spark, scratch, monkeypatch):
    # Made-up pages, each in two lines that share their words.
    pages = spark.createDataFrame([(f"p{i % 200}", f"common w{i % 200} x{i % 7}") for i in range(400)], "title string, text string")
    monkeypatch.setattr(search, "TASK_BYTES", 300)
    search.write_word_index(pages, spark.createDataFrame([("p1", 0.5)], "page string, rank double"), f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    assert len(index.inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = [(r.word, r.page) for r in index.collect()]
    assert len(rows) == len(set(rows)) and rows.count(("common", "p1")) == 1
    assert set(rows) == {(word, f"p{i % 200}") for i in range(400) for word in ("common", f"p{i % 200}", f"w{i % 200}", f"x{i % 7}")}
