from eventide.llm import host_reputation

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def judged(spark, urls, outcomes):
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = host_reputation.judge(pages, spark.createDataFrame(outcomes, "host string, good int"), RULES)
    assert rows.columns == ["page_id", "url", "host", "path", "rule", "verdict", "good_share", "bound"]
    return {r["page_id"]: r for r in rows.collect()}


def test_parts_and_rules(spark):
    cases = {
        "https://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://www.example.com/de/1": ("www.example.com", "/de/1", "example.com/de/", "block"),
        "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://net": ("net", "", None, "allow"),
        "x://y.net?u=http://z.org/fr/": ("y.net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://É.ORG/a\nb": ("É.org", "/a\nb", None, "allow"),
    }
    got = judged(spark, list(cases), [])
    assert [tuple(got[i])[2:6] for i in range(len(cases))] == list(cases.values())


def test_shares_are_shrunk_level_by_level(spark):
    outcomes = [("bad.site.io", 0)] * 60 + [("new.site.io", 0)] * 1 + [("a.good.io", 1)] * 50 + [("b.good.io", 1)] * 2
    outcomes += [(f"h{i}.com", i % 10 > 0) for i in range(200)] + [(None, 0), ("bad.site.io", None)]
    outcomes = [(h, None if g is None else int(g)) for h, g in outcomes]
    urls = [f"http://{h}/" for h in ("bad.site.io", "new.site.io", "other.site.io", "a.good.io", "h1.com", "unseen.xyz", "www.shop.co.uk")]
    got = judged(spark, urls, outcomes)
    share = {i: r["good_share"] for i, r in got.items()}
    assert got[0]["verdict"] == got[2]["verdict"] == "block"
    assert share[0] < 0.1 and share[1] < share[5] < share[3]
    assert all(got[i]["verdict"] == "allow" for i in (3, 4, 5, 6))


def test_registered_domains(spark):
    hosts = ["a.b.example.co.uk", "example.com", "com", "", "x.co.com"]
    rows = host_reputation.with_levels(spark.createDataFrame([(h,) for h in hosts], "host string")).collect()
    assert [(r["domain"], r["suffix"]) for r in rows] == [("example.co.uk", "co.uk"), ("example.com", "com"), ("com", "com"), ("", ""), ("co.com", "com")]


def test_empty_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert host_reputation.judge(pages, spark.createDataFrame([("a.io", 1)], "host string, good int"), RULES).count() == 0
