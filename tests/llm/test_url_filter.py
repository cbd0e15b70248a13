import random
import re

import pytest

from sales_engine.llm.url_filter import PATTERNS, PatternIndex, SiteRules, judge_urls, part_regex, read_patterns, split_url, whole_words

RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "com", "/de/"), ("allow", "shop.com", "/de/free"))


def pattern_regex(pattern):
    return ".*".join(map(part_regex, pattern.split("*")))


@pytest.mark.parametrize(
    ("url", "parts"),
    [
        ("HTTP://A.Example.ORG/Es/1?q=/x#y", ("a.example.org", "/Es/1")),
        ("https://a.com?x=/de/", ("a.com", "")),
        ("https://a.com#/de/", ("a.com", "")),
        ("a.com/de/", ("", "")),
        ("x://y://z/p", ("y:", "//z/p")),
        ("://", ("", "")),
        ("", ("", "")),
        (None, ("", "")),
    ],
)
def test_split_url(url, parts):
    assert split_url(url) == parts


@pytest.mark.parametrize(
    ("url", "rule"),
    [
        ("http://x.example.org/es/1", "example.org/es/"),
        ("http://myexample.org/es/1", "org/"),
        ("http://org", None),
        ("http://a.shop.com/de/free-1", "shop.com/de/free"),
        ("http://a.shop.com/de/1", "com/de/"),
        ("http://shop.com/DE/1", None),
    ],
)
def test_longest_site_rule_wins(url, rule):
    assert SiteRules(RULES).find(*split_url(url))[0] == rule


def test_index_finds_what_running_every_pattern_finds():
    patterns = [("block", p) for p in ("^ads^", "ads", "^big*sale^", "^cheap-pills^", "*.exe", "/track^", "^a.b^")] + [("allow", "^ads^help^")]
    urls = ["http://ads.com/x", "http://loads.com", "http://x.com/ads/help", "http://big.com/a-sale", "http://x.com/a.EXE", "http://x.com/track", "http://x/tracker", "http://a.b/", "http://cheap-pills.x", "plain"]
    index = PatternIndex(patterns, {"ads": 5, "cheap": 9})
    for url in urls:
        verdicts = {v for v, p in patterns if re.search(pattern_regex(p), url.lower(), re.DOTALL)}
        assert index.verdict(url) == ("block" if verdicts == {"block"} else "allow"), url
    assert [rule[0] for rule in index.by_word["pills"]] == ["block"] and "cheap" not in index.by_word


def test_words_next_to_an_open_end_are_no_key():
    assert whole_words("^big*sale^red^") == ["red"]
    assert whole_words("ads") == []


def test_pages(spark):
    urls = ["http://x.example.org/es/1", "http://m.free-bets.example.net/en/1", "http://news.example.net/en/1", None, "", "no scheme free-bets"]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, rule string, Host string")
    rows = sorted(judge_urls(pages, RULES).collect(), key=lambda r: r.page_id)
    assert [r.verdict for r in rows] == ["block", "block", "allow", "allow", "allow", "block"]
    assert [r.rule for r in rows] == ["example.org/es/", None, None, None, None, None]
    assert judge_urls(pages.limit(0), RULES, PATTERNS).count() == 0


def test_a_long_rule_list_finds_what_running_every_pattern_finds(spark):
    pick = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    made_up = [("allow" if pick.random() < 0.01 else "block", "^" + pick.choice(["^", ".", "^*^"]).join(pick.sample(words, pick.randrange(1, 4))) + "^") for _ in range(100_000)]
    made_up += [("block", "^w1*w2^"), ("allow", "*w77")]
    rules = spark.createDataFrame([*made_up, (None, "^x^"), ("block", None), made_up[0]], "verdict string, pattern string")
    patterns = read_patterns(rules)
    assert set(patterns) == set(made_up)
    urls = [f"http://{'.'.join(pick.sample(words, 3))}/{'/'.join(pick.sample(words, 4))}" for _ in range(300)]
    long = "http://w1.com/" + "w2-" * 100_000 + "w3"
    rows = judge_urls(spark.createDataFrame(list(enumerate([*urls, urls[0], long])), "page_id long, url string"), (), patterns).collect()
    assert len(rows) == len(urls) + 2 and {r.verdict for r in rows} == {"allow", "block"}
    forms = [(verdict, re.compile(pattern_regex(pattern), re.DOTALL)) for verdict, pattern in patterns[:20_000]]
    index = PatternIndex(patterns[:20_000], {})
    for url in urls[:20]:
        verdicts = {v for v, form in forms if form.search(url)}
        assert index.verdict(url) == ("block" if verdicts == {"block"} else "allow")
