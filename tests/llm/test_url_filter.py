"""Rules decide the urls they fit, the longest first; learned trees decide the rest."""

from mixlens.llm.jobs import URL_RULES
from mixlens.llm.url_filter import Rule, judge

CASES = [
    ("http://a.com/x", "a.com", "/x", "com/", "allow"),
    ("http://a.com", "a.com", "", None, None),
    ("HTTP://EXAMPLE.com/en/p?q=/x#f", "example.com", "/en/p", "example.com/en/", "block"),
    ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("http://m.www.example.com/en/a", "m.www.example.com", "/en/a", "www.example.com/en/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://b.net/es/1", "b.net", "/es/1", "net/es/", "block"),
    ("http://b.net/fr/", "b.net", "/fr/", "net/fr/", "block"),
    ("http://b.net/fr", "b.net", "/fr", None, None),
    ("http://b.net/FR/", "b.net", "/FR/", None, None),
    ("x://?a://b.com/", "", "", None, None),
    ("//a.com/x", "", "", None, None),
    ("http://É.com\n/x\ny?z", "É.com\n", "/x\ny", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(CASES)], "page_id long, url string, suffix string")
    judged = judge(pages, URL_RULES)
    got = {r.page_id: r for r in judged.collect()}
    assert len(got) == len(CASES)
    for i, (url, host, path, rule, verdict) in enumerate(CASES):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict in ([verdict] if verdict else ["allow", "block"]), url


def test_trees_learn_from_the_urls_that_rules_decide(spark):
    # Made up for the test: shops have long query strings, articles have none.
    shop = lambda i, host: f"http://{host}/item?id={i}&ref={i * 77}&session={i * 991}"
    article = lambda i, host: f"http://{host}/news/story-{'abcdefghij'[i % 10]}"
    urls = [shop(i, "shop.org") for i in range(60)] + [article(i, "news.org") for i in range(60)]
    urls += [shop(i, "other.org") for i in range(20)] + [article(i, "other.org") for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = judge(pages, [Rule("block", "shop.org/"), Rule("allow", "news.org/")])
    learned = {r.page_id: r.verdict for r in judged.where("rule is null").collect()}
    assert learned == {i: "block" if i < 140 else "allow" for i in range(120, 160)}


def test_without_urls_or_examples(spark):
    assert judge(spark.createDataFrame([], "page_id long, url string"), URL_RULES).count() == 0
    alone = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert [r.verdict for r in judge(alone, URL_RULES).collect()] == ["allow"]
