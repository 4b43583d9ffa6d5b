"""URL parsing, rules and template purity."""

from __future__ import annotations

from marketlens.llm.url_templates import judge_urls

RULES = [("allow", "good.example/"), ("block", "good.example/spam/"), ("block", "bad.example/a/")]


def judged(spark, urls):
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    return [r.asDict() for r in sorted(judge_urls(df, RULES).collect(), key=lambda r: r.page_id)]


def test_parts_and_rules(spark):
    got = judged(spark, ["HTTP://WWW.Good.Example/Spam?x#y", "http://good.example/spam/1", "http://good.example?q=/a", None, "no scheme",
                         "a://notgood.example/b://c", "x://good.example"])
    assert [(r["host"], r["path"], r["rule"]) for r in got] == [
        ("www.good.example", "/Spam", "good.example/"), ("good.example", "/spam/1", "good.example/spam/"), ("good.example", "", None),
        ("", "", None), ("", "", None), ("notgood.example", "/b://c", None), ("good.example", "", None)]


def test_templates_follow_their_labelled_pages(spark):
    urls = ([f"http://bad.example/a/{i}" for i in range(40)] + [f"http://bad.example/b/{i}" for i in range(5)]
            + [f"http://good.example/c/{i}.html" for i in range(60)] + [f"http://new.example/{w}" for w in ("x", "y")])
    got = judged(spark, urls)
    by = {r["path"][:3]: (r["verdict"], r["template"]) for r in got if r["host"] == "bad.example"}
    assert by["/b/"][0] == "allow" and by["/a/"] == ("block", "bad.example/a/*")
    assert {r["verdict"] for r in got if r["host"] == "new.example"} == {"allow"}
    assert len(got) == len(urls)


def test_small_and_deep_sections_keep_their_own_record(spark):
    rules = [("allow", "h.example/fr/"), ("block", "h.example/de/"), ("allow", "d.example/a/b/c/good/"), ("block", "d.example/a/b/c/bad/p")]
    urls = ([f"http://h.example/fr/{i}" for i in range(400)] + [f"http://h.example/{s}/{i}" for s in ("de", "es") for i in range(8)]
            + [f"http://d.example/a/b/c/good/{i}" for i in range(60)] + [f"http://d.example/a/b/c/bad/{s}{i}" for s in "pq" for i in range(40)])
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge_urls(df, rules).filter("rule is null").groupBy("host", "verdict").count().collect()
    assert {tuple(r) for r in got} == {("h.example", "allow", 8), ("d.example", "block", 40)}


def test_one_blocked_section_leaves_the_others_alone(spark):
    """Two blocked sections that agree speak for a third; one alone does not."""
    rules = [("block", "one.example/de/"), ("block", "two.example/de/"), ("block", "two.example/fr/"), ("allow", "ok.example/")]
    urls = [f"http://{h}.example/{s}/{i}" for h in ("one", "two") for s, n in (("en", 200), ("de", 20), ("fr", 20 * (h == "two"))) for i in range(n)]
    df = spark.createDataFrame(list(enumerate(urls + [f"http://ok.example/a/{i}" for i in range(300)])), "page_id long, url string")
    got = judge_urls(df, rules).filter("rule is null").groupBy("host", "verdict").count().collect()
    assert {tuple(r) for r in got} == {("one.example", "allow", 200), ("two.example", "block", 200)}


def test_empty_table(spark):
    assert judged(spark, []) == []
