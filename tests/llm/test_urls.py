from lectern.llm.urls import judge_urls

SCHEMA = "page_id long, url string, host string, score string"


def judged(spark, urls):
    df = spark.createDataFrame([(i, u, "", "") for i, u in enumerate(urls)], SCHEMA)
    return {r.page_id: r for r in judge_urls(df).collect()}


def test_host_path_and_longest_rule(spark):
    cases = {"http://A.Example.NET/en/x?q=/de/": ("a.example.net", "/en/x", "example.net/en/", "allow"),
             "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
             "ftp://notexample.com/de/1": ("notexample.com", "/de/1", None, None),
             "http://www.example.com/de/#x": ("www.example.com", "/de/", "example.com/de/", "block"),
             "http://x.org/fr/a": ("x.org", "/fr/a", "org/fr/", "allow"), "http://x.net": ("x.net", "", None, None),
             "http://x.net?a/b": ("x.net", "", None, None), "no scheme.net/": ("", "", None, None), None: ("", "", None, None),
             "http://ÄB.com/de/": ("Äb.com", "/de/", None, None), "a://b://c.net/": ("b:", "//c.net/", None, None)}
    got = judged(spark, list(cases))
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict in ("allow", "block") and verdict in (None, got[i].verdict)


def test_the_model_follows_the_decided_addresses(spark):
    good = [f"http://site{i % 7}.org/fr/recette/{i}" for i in range(60)]
    bad = [f"http://casino{i % 7}.net/win/{i}" for i in range(60)]
    new = ["http://site3.com/xx/recette/5", "http://casino3.com/win/77"]
    got = judged(spark, good + bad + new)
    assert (got[120].rule, got[120].verdict) == (None, "allow") and (got[121].rule, got[121].verdict) == (None, "block")


def test_one_class_long_urls_and_empty_tables(spark):
    urls = ["http://a.com/x", "http://a.com/x", "http://a.com/" + "long" * 5000]
    assert all(r.verdict == "allow" for r in judged(spark, urls).values())
    assert judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0
