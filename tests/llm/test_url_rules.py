"""Listed and learned rules on made-up URLs."""

from trendlens.llm import url_rules

LISTED = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged(spark, urls, listed=LISTED):
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    out = url_rules.judge_urls(rows, listed)
    assert out.columns == ["page_id", "url", "host", "path", "rule", "verdict", "learned_rule"]
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out.collect()}


def test_the_longest_entry_decides(spark):
    urls = ["HTTP://A.Example.NET/en/1?q=/x", "https://example.net/EN/", "http://a.net", "x://anet/", "http://b.org/fr/#a", "http://b.org/de/fr/",
            "http://www.example.com/de/x?y#z", "http://badexample.com/de/", None, "no scheme", "", "a://b?c://d/e", "http://x.net/en/\nnew", "http://b.org/fr/#a"]
    expected = [("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/EN/", "net/", "block"), ("a.net", "", None, "allow"),
                ("anet", "/", None, "allow"), ("b.org", "/fr/", "org/fr/", "allow"), ("b.org", "/de/fr/", None, "allow"),
                ("www.example.com", "/de/x", "example.com/de/", "block"), ("badexample.com", "/de/", None, "allow"), ("", "", None, "allow"),
                ("", "", None, "allow"), ("", "", None, "allow"), ("b", "", None, "allow"), ("x.net", "/en/\nnew", "net/", "block"), ("b.org", "/fr/", "org/fr/", "allow")]
    assert judged(spark, urls) == dict(enumerate(expected))
    assert judged(spark, []) == {}


def test_learned_combinations_block_unlisted_urls(spark):
    """Betting pages are blocked by the list on one site; only both words together mark them."""
    listed = {"a.test/": "block"}
    bad = [f"http://a.test/bet/win/{i}" for i in range(40)]
    fine = [f"http://b.test/{word}/{i}" for i in range(40) for word in ("bet", "win")]
    new = ["http://c.test/win/now/bet", "http://c.test/bet/", "http://c.test/better/winner"]
    got = judged(spark, bad + fine + new, listed)
    assert [got[i][3] for i in range(len(bad + fine), len(got))] == ["block", "allow", "allow"]
    assert all(got[i][3] == ("block" if i < 40 else "allow") for i in range(120))


def test_words_far_down_a_long_path_are_learned(spark):
    """All URLs share a phrase of thirty words; what marks the blocked ones comes after it."""
    long = "/".join(f"part{i}" for i in range(30))
    bad = [f"http://a.test/{long}/bet/win/{i}" for i in range(20)]
    fine = [f"http://b.test/{long}/{word}/{i}" for i in range(20) for word in ("bet", "win")]
    got = judged(spark, bad + fine + [f"http://c.test/{long}/win/bet", f"http://c.test/{long}/bet"], {"a.test/": "block"})
    assert [got[i][3] for i in (60, 61)] == ["block", "allow"]


def test_rules_equal_a_count_of_all_combinations(spark):
    from itertools import combinations

    rows = [("h", "/" + "/".join(w for j, w in enumerate("abcde") if i >> j & 1) + f"/{i}x{k}", i & 3 == 3 or i & 24 == 24 and k % 9 > 0)
            for i in range(32) for k in range(12)]
    rules = url_rules.learn_rules(spark.createDataFrame(rows, "host string, path string, blocked boolean"), min_confidence=0.85).collect()
    holds = lambda words: [b for h, p, b in rows if words <= {h, *p.split("/")}]
    good = [set(c) for n in range(1, 7) for c in combinations("habcde", n) if len(holds(set(c))) >= 10 and sum(holds(set(c))) >= 0.85 * len(holds(set(c)))]
    least = {" ".join(sorted(g)) for g in good if not any(o < g for o in good)}
    assert {r.rule for r in rules} == least
