"""Address rules against a brute-force reading, on addresses made up for the tests."""

from colophon.llm.url_filter import RULES, judge_urls, url_filter

URLS = [None, "", "no scheme", "://", "http://net", "http://net/", "HTTP://A.Example.NET/en/x?y=/de/#z", "https://example.net/en", "x://example.com/de/",
        "http://badexample.com/de/1", "http://a.b.example.com/de/1", "http://example.com/DE/1", "http://x.org/fr/a://b.net/", "http://x.org?fr/",
        "http://x.org#/fr/", "http://example.net:80/en/", "http://a..net/1", "http://net./", "http://ÄB.NET/é", "http://x.org/fr/", "http://x.org/fr/",
        "http://x.net/\n://y.org/fr/"]


def brute(url, rules, default="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        stop = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, rest = "".join(c.lower() if c.isascii() else c for c in rest[:stop]), rest[stop:]
        path = rest[:min((rest.find(c) for c in "?#" if c in rest), default=len(rest))]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, default)))


def test_rules_match_brute_force(spark):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS)], "page_id long, url string, host string, rule string")
    more = [*RULES, ("b.example.com", "/", "allow"), ("example.com", "/de/1", "allow"), ("x.org", "", "block"), ("x.org", "", "allow")]
    for rules in (RULES, more):
        table = spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")
        rows = judge_urls(pages, table).collect()
        assert {r[0]: tuple(r[4:]) for r in rows} == {i: brute(u, rules) for i, u in enumerate(URLS)} and len(rows) == len(URLS)


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r)[2:] for r in judge_urls(pages, none, default="block").collect()] == [("a.net", "/", None, "block")]
    assert judge_urls(pages.limit(0), none).count() == 0


def test_every_page(spark, sf001):
    pages = dict(spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url").collect())
    assert {r.page_id: tuple(r)[1:] for r in url_filter(spark, sf001).collect()} == {i: brute(u, RULES) for i, u in pages.items()}


def test_very_long_addresses(spark):
    urls = ["http://" + "a." * 100_000 + "net/x", "http://" + "a" * 200_000 + ".org/fr/" + "b/" * 100_000, "http://x.org/" + "fr/" * 60_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert {r.page_id: tuple(r)[2:] for r in rows} == {i: brute(u, RULES) for i, u in enumerate(urls)}
