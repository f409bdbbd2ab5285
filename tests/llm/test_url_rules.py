from __future__ import annotations

import re

from ledgerlens.llm import url_rules
from ledgerlens.llm.queries import URL_RULES

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
# Made-up addresses, some of them malformed on purpose.
URLS = [
    None, "", "no scheme.org/", "http://", "http://org/", "https://EXAMPLE.org/es/9", "http://xexample.org/es/9", "http://a.b.example.org/en/12#x",
    "http://example.org/en/2", "http://example.org", "http://example.org?x=/es/", "ftp://a.com/fr/1?u=http://b.org/", "http://a.com/de/", "http://a.com/DE/",
    "http://cheap-pills.example.com/en/1", "http://pillsbury.com/", "http://casino.example.org/x", "http://a.com:80/fr/", "http://é.org/", "x://y://org/",
    "http://example.org/es", "http://spam-farm.example.com/fr/1", "http://a\nb.org/z",
]


def _expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_match_a_plain_loop(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id int, url string, host string")
    got = {r.page_id: r for r in url_rules.judge_urls(pages, URL_RULES).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule, verdict = _expected(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == verdict if rule else got[i].verdict in ("allow", "block")
    by_url = {u: got[i].verdict for i, u in enumerate(URLS)}
    assert by_url["http://cheap-pills.example.com/en/1"] == "block"
    assert by_url["http://pillsbury.com/"] == "allow"


def test_no_pages_and_no_rules(spark):
    empty = spark.createDataFrame([], "page_id int, url string")
    assert url_rules.judge_urls(empty, URL_RULES).collect() == []
    one = spark.createDataFrame([(1, "http://org/")], "page_id int, url string")
    assert url_rules.judge_urls(one, []).first().verdict == "allow"
