from tessera.llm.urls import filter_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]
URLS = ["http://a.example.org/es/1?x=1", "https://EXAMPLE.org/en/1234.html#t", "https://example.org/en/2", "x.org/es/",
        "http://notexample.org/es/", "http://a.b.com/fr/", "http://com/de/9", "http://com.example/de/9", None, "",
        "http://example.org", "http://example.org?/es/", "a://b://example.org/es/", "http://example.org:80/es/",
        "http://É.com/de/\nx", "http://...com/de/", "http://example.net/fr/"]


def brute_force(url):
    if not url or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = lambda s, marks: min([s.find(m) for m in marks if m in s], default=len(s))
    host, tail = rest[: cut(rest, "/?#")], rest[cut(rest, "/?#") :]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    path = tail[: cut(tail, "?#")]
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_verdicts_match_brute_force(spark):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS * 2)], "page_id long, url string, digest string, prefix string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = filter_urls(pages, rules).collect()
    assert len(rows) == 2 * len(URLS)
    for r in rows:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == brute_force(r["url"]), r["url"]
        assert r["digest"] == "x"
    assert filter_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in filter_urls(pages, rules.limit(0), default="block").collect()} == {"block"}
