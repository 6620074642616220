"""Rules mined from web addresses made up for the test."""

from __future__ import annotations

import itertools
import random
import time

from lunchlens.llm.jobs import URL_RULES
from lunchlens.llm.url_rules import judge_urls, mine_rules


def verdicts(spark, pages, urls):
    rules = mine_rules(spark.createDataFrame(pages, "url string, bad boolean"))
    return [r.verdict for r in judge_urls(spark.createDataFrame(enumerate(urls), "n long, url string"), [], rules).orderBy("n").collect()]


def test_rules_reach_late_path_words_other_subdomains_and_combinations(spark):
    pages = [(f"http://s{i}.net/a/b/c/{'garden' if i % 3 else 'poker'}/{i}", i % 3 == 0) for i in range(200)]
    pages += [(f"http://m.casino.example.com/{i}", True) for i in range(50)] + [(f"http://www.example.com/{i}", False) for i in range(60)]
    for first, second, bad in (("red", "blue", True), ("red", "green", False), ("grey", "blue", False)):
        pages += [(f"http://t{i}.org/{first}/{second}", bad) for i in range(40 if bad else 60)]
    urls = ["http://new.net/x/y/z/v/poker", "http://www.casino.example.com/", "http://example.com/", "http://new.net/a/b/c/garden"]
    urls += ["http://new.org/red/x/blue", "http://new.org/red", "http://new.org/blue", None]
    assert verdicts(spark, pages, urls) == ["block", "block", "allow", "allow", "block", "allow", "allow", "allow"]


def test_a_rule_needs_no_more_bad_pages_in_a_large_table(spark):
    pages = [(f"http://casino.example.com/{i}", True) for i in range(30)]
    others = [(f"http://s{i}.org/{i}", False) for i in range(20_000)]
    urls = ["http://casino.example.com/new", "http://s1.org/1"]
    assert verdicts(spark, pages, urls) == ["block", "allow"] == verdicts(spark, pages + others, urls)


def test_shared_path_words_do_not_multiply(spark):
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(30)]
    pages = []
    for i in range(100):  # every word is missing on one page; only "red" with "blue" tells
        colours = ["red/blue", "red", "blue", "red", "blue"][i % 5]
        pages.append((f"http://s.org/{'/'.join(w for k, w in enumerate(words) if k != i)}/{colours}", i % 5 == 0))
    start = time.monotonic()
    urls = [f"http://s.org/{'/'.join(words)}/{c}" for c in ("blue/red", "red", "blue")]
    assert verdicts(spark, pages, urls) == ["block", "allow", "allow"]
    assert time.monotonic() - start < 60


def test_verdicts_equal_a_search_of_all_combinations(spark):
    rng, words = random.Random(3), ["aa", "bb", "cc", "dd", "ee"]
    pages = []
    for i in range(600):
        own = [w for w in words if rng.random() < 0.5]
        bad = rng.random() < (0.8 if {"aa", "bb"} <= set(own) else 0.3 if "cc" in own else 0.1)
        pages.append((f"http://h{i}.net/{'/'.join(own)}", bad))
    tokens = lambda url: set(url.split("/")[3:]) - {""}
    rules = []
    for size in range(1, 6):
        for rule in itertools.combinations(words, size):
            met = [bad for url, bad in pages if set(rule) <= tokens(url)]
            if sum(met) >= 20 and sum(met) >= len(met) / 2:
                rules.append(set(rule))
    urls = [f"http://new.org/{'/'.join(c)}" for size in range(6) for c in itertools.combinations(words, size)]
    assert verdicts(spark, pages, urls) == ["block" if any(r <= tokens(u) for r in rules) else "allow" for u in urls]


def test_combinations_are_found_among_many_more_telling_tokens(spark):
    decoys = [f"d{chr(97 + i)}" for i in range(12)]
    pages = []
    for i in range(30):  # only "red" with "blue" tells; each decoy is more often on bad pages than these are
        pages.append((f"http://s{i}.net/{'/'.join(decoys)}/red/blue", True))
    pages += [(f"http://t{i}.net/{d}", False) for d in decoys for i in range(40)]
    pages += [(f"http://u{i}.net/{'/'.join(decoys)}", False) for i in range(35)]
    pages += [(f"http://v{i}.net/{colour}", False) for colour in ("red", "blue") for i in range(90)]
    assert verdicts(spark, pages, ["http://new.org/red/blue", "http://new.org/red", "http://new.org/blue"]) == ["block", "allow", "allow"]


def test_every_word_of_a_template_can_take_part_in_a_rule(spark):
    pages = [(f"http://s{i}.net/shop/item/{'red' if i % 3 else 'green'}", i % 3 > 0) for i in range(90)]
    pages += [(f"http://t{i}.net/red", False) for i in range(90)]
    pages += [(f"http://u{i}.net/shop/item", False) for i in range(90)]
    assert verdicts(spark, pages, ["http://new.org/shop/red", "http://new.org/item/red", "http://new.org/red"]) == ["block", "block", "allow"]


def test_other_columns_and_odd_rows(spark):
    rules = mine_rules(spark.createDataFrame([(None, True), ("http://a.fi/x", None)], "url string, bad boolean"))
    names = ["url", "matched_url", "token", "tokens", "own", "path", "rarest", "confidence"]
    pages = spark.createDataFrame([(None, *"abcdefg"), ("no scheme", *"abcdefg"), ("no scheme", *"abcdefg")], names)
    rows = judge_urls(pages, [], rules).collect()
    assert len(rows) == 3 and {(r.matched_url, r.token, r.tokens, r.own, r.path, r.rarest, r.verdict) for r in rows} == {(*"abcd", "", "f", "allow")}
    assert judge_urls(pages.limit(0), [], rules).count() == 0


def test_listed_rules_allow_and_block(spark):
    expected = {
        "http://a.org/x": ("org/", "allow"),
        "http://www.example.org/es/1": ("example.org/es/", "block"),
        "http://example.org/en/12": ("example.org/en/1", "block"),
        "http://example.org/en/2": ("org/", "allow"),
        "http://a.com/fr/1": ("com/fr/", "allow"),
        "http://a.com/de/1": ("com/de/", "block"),
        "http://a.com/en/1": (None, "allow"),
    }
    none = mine_rules(spark.createDataFrame([], "url string, bad boolean"))
    rows = judge_urls(spark.createDataFrame([(u,) for u in expected], "url string"), URL_RULES, none).collect()
    assert {r.url: (r.rule, r.verdict) for r in rows} == expected
