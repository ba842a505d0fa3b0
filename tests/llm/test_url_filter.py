"""URL rules on odd addresses, and verdicts spread over links, against a plain computation."""

from __future__ import annotations

from riskflow.llm.url_filter import UrlRule, judge_urls, spread

RULES = [UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"), UrlRule("block", "bad.org"), UrlRule("allow", "good.org")]


def test_rules_and_parts_of_addresses(spark):
    urls = {
        1: ("HTTP://A.Example.NET/en/1?x#y", ("a.example.net", "/en/1", "example.net/en/", "allow")),
        2: ("https://example.net/EN/", ("example.net", "/EN/", "net/", "block")),
        3: ("x://net/#://y/", ("net", "/", "net/", "block")),
        4: ("http://planet/", ("planet", "/", None, "allow")),
        5: ("example.net/en/", ("", "", None, "allow")),
        6: (None, ("", "", None, "allow")),
        7: ("http://É.net?a/b", ("É.net", "", None, "allow")),
    }
    pages = spark.createDataFrame([(i, url, None, "x") for i, (url, _) in urls.items()], "page_id long, url string, html string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES).collect()}
    assert got == {i: expected for i, (_, expected) in urls.items()}
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_links_carry_trust_forwards_and_distrust_backwards(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/p">x</a>' for h in hosts)
    pages = spark.createDataFrame(
        [
            (1, "http://good.org/", link("friend.com")), (2, "http://bad.org/", link("victim.com")), (3, "http://farm.com/", link("BAD.org", "farm.com")),
            (4, "http://friend.com/", ""), (5, "http://victim.com/", ""), (6, "http://lone.com/", None), (6, "http://lone.com/", None),
        ],
        "page_id long, url string, html string")
    rows = judge_urls(pages, RULES).collect()
    by_host = {r.host: r for r in rows}
    assert len(rows) == 7 and {h for h, r in by_host.items() if r.verdict == "block"} == {"bad.org", "farm.com"}
    assert by_host["friend.com"].trust > 0 and by_host["farm.com"].distrust > 0 and by_host["victim.com"].distrust == 0


def test_links_to_a_popular_blocked_host_count_in_full(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/p">x</a>' for h in hosts)
    pages = [(0, "http://bad.org/", ""), (1, "http://portal.com/", link("bad.org", *(f"site{i}.com" for i in range(50))))]
    pages += [(i, f"http://farm{i}.com/", link("bad.org", "other.com")) for i in range(2, 402)]
    rows = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES).collect()
    assert [r.host for r in rows if r.verdict == "allow"] == ["portal.com"]


def test_links_to_blocked_hosts_without_pages_count(spark):
    pages = [(1, "http://farm.com/", '<a href="//casino.net/">x</a>'), (2, "http://shop.com/", '<a href="//news.com/">x</a>')]
    rows = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES).collect()
    assert {r.host: r.verdict for r in rows} == {"farm.com": "block", "shop.com": "allow"}


def test_a_long_chain_of_links_is_blocked_to_its_end(spark):
    link = lambda host: f'<a href="http://{host}/">x</a>'
    pages = [(0, "http://bad.org/", link("www.bad.org")), (1, "http://www.bad.org/", link("bad.org")), (2, "http://h0.com/", link("bad.org"))]
    pages += [(k + 2, f"http://h{k}.com/", link(f"h{k - 1}.com")) for k in range(1, 28)]
    rows = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES).collect()
    assert {r.verdict for r in rows} == {"block"} and len(rows) == 30


def test_spread_equals_a_plain_iteration(spark):
    edges = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c")]
    links = spark.createDataFrame(edges, "source string, target string")
    hosts = spark.createDataFrame([(h, float(h == "a")) for h in "abcd"], "host string, seed double")
    for mean in (False, True):
        got = {r.host: r.score for r in spread(links, hosts, mean=mean).collect()}
        degree = lambda s, t: sum((y == t) if mean else (x == s) for x, y in edges)
        score = {"a": 0.15}
        for _ in range(200):
            score = {h: 0.15 * (h == "a") + sum(0.85 * score.get(s, 0) / degree(s, t) for s, t in edges if t == h) for h in "abcd"}
        assert all(abs(got[h] - score[h]) < 1e-5 for h in "abcd")
