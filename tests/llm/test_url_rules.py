"""URL rules against plain Python."""

import numpy as np

from effortlens.llm import url_rules

HOSTS = ["", "org", "a.org", "b.a.org", "ba.org", "x.b.a.org", "com", "a.com", "a.org.com", "A.ORG", "é.org", "..org"]
PATHS = ["", "/", "/a", "/a/", "/a/b", "/a/b/c", "/ab", "/é", "/\U0010ffff", "/a b", "/A"]


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([i for i in map(rest.find, "?#") if i >= 0], default=len(rest))
    rest = rest[:end]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c < "\x80" else c for c in host), slash + path


def verdict(url, rules):
    host, path = parts(url)
    fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in rules
            if (h == "" or host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_judge_equals_trying_every_rule(spark):
    random = np.random.default_rng(5)
    urls = [f"{scheme}://{host}{path}{rest}" for host in HOSTS for path in PATHS for scheme, rest in (("http", ""), ("x://y", "?a#b"), ("https", "#://"))]
    urls += [None, "", "no address", "://", "http://" + "a." * 5000 + "org/a/b", "http://a.org/" + "a/" * 50_000] + ["http://a.org/a"] * 200
    pages = spark.createDataFrame([(i, url, "x", "y") for i, url in enumerate(urls)], "page_id long, url string, rule string, key string").repartition(5)
    for size in (0, 40):
        pairs = [(h.lower(), p) for h in HOSTS for p in PATHS]
        rules = [(*pairs[i], ("allow", "block")[random.integers(2)]) for i in random.permutation(len(pairs))[:size]]
        found = url_rules.judge(pages, url_rules.rule_table(spark, rules) if rules else spark.createDataFrame([], "host string, path string, verdict string"))
        rows = found.collect()
        assert len(rows) == len(urls)
        for row in rows:
            assert (row.host, row.path, row.rule, row.verdict) == verdict(urls[row.page_id], rules)


def test_keep_allowed_passes_columns_through(spark):
    rows = [(1, "http://shop.example/ads/1", "a"), (2, "http://shop.example/news", "b"), (3, None, "c"), (2, "http://shop.example/news", "b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    rules = url_rules.rule_table(spark, (("example", "/ads/", "block"), ("example", "/ads/", "allow"), ("", "", "allow")))
    kept = url_rules.keep_allowed(pages, rules)
    assert kept.columns == pages.columns and sorted(r.verdict for r in kept.collect()) == ["b", "b", "c"]
    assert url_rules.keep_allowed(pages.limit(0), rules).count() == 0
