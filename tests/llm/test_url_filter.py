import random

from skytrail.llm import url_filter


def by_hand(url, rules):
    """The rule that decides, by trying all of them."""
    _, found, rest = (url or "").partition("://")
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:end] if found else "", rest[end:] if found else ""
    host = "".join(c.lower() if c.isascii() else c for c in host)
    path = path[: min((path.find(c) for c in "?#" if c in path), default=len(path))]
    fitting = [r for r in rules if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    best = max(fitting, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_longest_rule_decides(spark):
    rules = [
        url_filter.rule(*r)
        for r in [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr"),
                  ("block", "org"), ("allow", "b.org/a/b/c"), ("block", "b.org/a/b/"), ("block", "é.org/ü/"), ("allow", "é.org/ü/")]
    ]
    rng = random.Random(5)
    hosts = ["com", "www.example.com", "WWW.Example.COM", "xexample.com", "a.b.org", "é.org", "net", "shop.net", "net:80", "a..com", "com.", "x.www.example.com", ""]
    paths = ["", "/", "/en/", "/en", "/en/a/b?c=/d", "/es/1#top", "/fr", "/france", "/a/b/c", "/a/b/cd/e", "/a/b/", "/ü/x", "#a/b", "?x://y/z", "//", "/en//\n/x", "/En/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "www.example.com/en/", "a\n://com/x", "x://com/" + "a/" * 20_000, "x://" + "a." * 20_000 + "com/"]
    urls += rng.choices(urls, k=50)
    pages = spark.createDataFrame([(i, u, "v", "r", 0) for i, u in enumerate(urls)], "page_id long, url string, verdict string, rule string, row int")
    got = url_filter.judge(pages, spark.createDataFrame(rules))
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    rows = {r.page_id: tuple(r)[1:] for r in got.collect()}
    assert len(rows) == got.count() == len(urls)
    for i, u in enumerate(urls):
        assert rows[i] == by_hand(u, rules), u[:80]


def test_without_rules_pages_or_ids(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(None, "http://a.com/"), (None, "http://a.com/"), (1, None)], "page_id long, url string")
    assert [r.verdict for r in url_filter.judge(pages, none, "block").collect()] == ["block"] * 3
    assert url_filter.judge(pages.limit(0), none).count() == 0


def test_a_long_rule_list_is_joined_without_sending_it_whole(spark):
    rules = spark.range(3000).selectExpr("concat('s', id, '.com') host", "'/' path", "'block' verdict")
    pages = spark.range(2000).selectExpr("id page_id", "concat('http://www.s', id * 2, '.com/', id) url")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = url_filter.judge(pages, rules).groupBy("verdict").count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert {r.verdict: r["count"] for r in got} == {"block": 1500, "allow": 500}
