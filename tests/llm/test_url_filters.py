"""Rules for urls, and trust along links, against plain Python versions. All hosts are made up."""

from __future__ import annotations

import pytest

from martkit.llm import url_filters
from martkit.llm.work import ROW

SCHEMA = f"{ROW} long, url string, html string, host string, verdict string"


def _pages(spark, rows):
    return spark.createDataFrame([(i, url, html, "x", "y") for i, (url, html) in enumerate(rows)], SCHEMA)


def _judged(spark, rows, allow, block):
    return {r[ROW]: r for r in url_filters.judge(_pages(spark, rows), allow, block).collect()}


def test_the_longest_rule_wins(spark):
    cases = {
        "http://Shop.Example/a/b?x=/c/#d": ("shop.example", "/a/b", "shop.example/a/", "allow"),
        "http://www.shop.example/a/": ("www.shop.example", "/a/", "shop.example/a/", "allow"),
        "http://shop.example/b": ("shop.example", "/b", "example/", "block"),
        "http://myshop.example/a/": ("myshop.example", "/a/", "example/", "block"),
        "http://shop.example": ("shop.example", "", None, "allow"),  # no path, so no rule with one fits
        "http://both.test/": ("both.test", "/", "both.test/", "block"),
        "http://a?b://c/d": ("a", "", None, "allow"),
        "//shop.example/a/": ("", "", None, "allow"),
        "x\n://example/": ("example", "/", "example/", "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    found = _judged(spark, [(url, None) for url in cases], ["shop.example/a/", "both.test/"], ["example/", "both.test/", ""])
    for i, (url, want) in enumerate(cases.items()):
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == want, url


def _walks(starts, links):
    """Share of the walks at each host that began marked; ``starts``: host to (pages, marked)."""
    now = {h: (float(n), float(m)) for h, (n, m) in starts.items()}
    total = dict(now)
    for _ in range(url_filters.WALKED):
        after = {}
        for (a, b), n in links.items():
            out = sum(k for (x, _), k in links.items() if x == a)
            part = url_filters.GOES_ON * n / out
            p, m = now.get(a, (0, 0))
            q, o = after.get(b, (0, 0))
            after[b] = q + part * p, o + part * m
        now = after
        for h, (p, m) in now.items():
            q, o = total.get(h, (0, 0))
            total[h] = p + q, m + o
    return {h: m / p for h, (p, m) in total.items()}


def test_distrust_spreads_against_links(spark):
    link = lambda *hosts: "".join(f"<a href='https://{h}/x'>" for h in hosts) + "<a href=/own>"
    rows = [(f"http://farm.test/{i}", link("bad.test", "bad.test", "good.test")) for i in range(2)]
    rows += [(f"http://bad.test/{i}", link("bad.test")) for i in range(7)] + [("http://bad.test/x", None)]
    rows += [("http://good.test/1", link("news.test")), ("http://news.test/1", link("good.test", "bad.test", "good.test", "good.test"))]
    rows += [("http://alone.test/1", "")]
    found = _judged(spark, rows, ["good.test/"], ["bad.test/"])
    links = {("farm.test", "bad.test"): 4, ("farm.test", "good.test"): 2, ("good.test", "news.test"): 1,
             ("news.test", "good.test"): 3, ("news.test", "bad.test"): 1}
    pages = {"farm.test": 2, "bad.test": 8, "good.test": 1, "news.test": 1, "alone.test": 1}
    trust = _walks({h: (n, n * (h == "good.test")) for h, n in pages.items()}, links)
    distrust = _walks({h: (n, n * (h == "bad.test")) for h, n in pages.items()}, {(b, a): n for (a, b), n in links.items()})
    for r in found.values():
        assert r.trust == pytest.approx(trust[r.host]) and r.distrust == pytest.approx(distrust[r.host])
    verdicts = {r.host: r.verdict for r in found.values()}
    assert verdicts == {"farm.test": "block", "bad.test": "block", "good.test": "allow", "news.test": "allow", "alone.test": "allow"}


def test_no_pages(spark):
    assert _judged(spark, [], ["a/"], []) == {}
