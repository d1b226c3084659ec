import random

from tillroll.llm.urls import judge, sweep

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def plain(host, path, rules):
    fits = [i for i, (_, h, p) in enumerate(rules) if (host == h or host.endswith(f".{h}")) and path.startswith(p)]
    return max(fits, key=lambda i: (len(rules[i][1]), len(rules[i][2])), default=None)


def test_sweep_equals_trying_every_rule():
    pick = random.Random(4)
    host = lambda: ".".join(pick.choice(["a", "ab", "b", "a-b", "c"]) for _ in range(pick.randrange(1, 5)))
    path = lambda: "/" + "/".join(pick.choice(["x", "y", "xy"]) for _ in range(pick.randrange(3)))
    rules = list({(h, p): ("block", h, p) for h, p in ((host(), path()) for _ in range(60))}.values())
    urls = [(host(), path()) for _ in range(800)] + [("", "")]
    assert sweep(urls, rules) == [plain(h, p, rules) for h, p in urls]
    assert sweep(urls, []) == [None] * len(urls) and sweep([], rules) == []


def test_parts_and_verdicts(spark):
    cases = {
        "http://WWW.Example.NET/en/x?q=/de/": ("www.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "x://a.example.com/de/#top": ("a.example.com", "/de/", "example.com/de/", "block"),
        "//example.com/de/": ("", "", None, "allow"),
        "http://b.org?x=/fr/": ("b.org", "", None, "allow"),
        "http://Ü.org/fr/": ("Ü.org", "/fr/", "org/fr/", "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string").selectExpr("*", "'x' AS host", "1 AS rule")
    got = {r.page_id: tuple(r)[1:] for r in judge(pages, RULES).collect()}
    assert got == dict(enumerate(cases.values()))
    assert judge(pages.limit(0), RULES).count() == 0
