"""Test site rules against hand-written cases and mined rules against brute force. All URLs are synthetic."""

import itertools
import random

from kerbline.llm.queries import SITE_RULES
from kerbline.llm.url_filter import (
    RULES_SCHEMA,
    MiningSettings,
    judge_urls,
    label_pages,
    mine_url_rules,
)
from tests.builders import table
from tests.comparison import assert_rows
from tests.llm.corpus import with_conflicting_columns

LABELLED_URLS_SCHEMA = "url string, unwanted boolean"


def make_pages(spark, rows):
    return with_conflicting_columns(table(spark, "page_id long, url string", rows))


def test_longest_site_rule_takes_precedence_and_malformed_urls_are_allowed(spark):
    long_path = "/x" * 100_000
    cases = {
        "http://A.Example.NET/en/Page?x#y": (
            "a.example.net",
            "/en/Page",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?next=/en/": ("example.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "://example.com/de/#http://org/fr/": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "x://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        f"http://net{long_path}": ("net", long_path, "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), *enumerate(cases), (None, "")]
    classified = judge_urls(
        make_pages(spark, rows), table(spark, RULES_SCHEMA, []), SITE_RULES
    )
    assert_rows(
        classified, [(page_id, *cases[url], None, None) for page_id, url in rows]
    )


def test_labels_rated_pages_by_rating_or_whole_word_spam_match_in_host(spark):
    urls = [
        "x://Big-Casino.test/",
        "x://casinos.test/casino",
        "x://a.test/",
        "x://b.test/",
        "x://casino.test/",
    ]
    ratings = table(
        spark, "page_id long, rated_bad boolean", enumerate([False, False, True, None])
    )
    assert_rows(
        label_pages(make_pages(spark, enumerate(urls)), ratings),
        zip(urls, [True, False, True, None]),
    )


def test_mined_rules_are_minimal_itemsets_meeting_confidence_threshold(
    as_if_large, monkeypatch
):
    monkeypatch.setattr("kerbline.llm.url_filter._TOKENS_PER_BASKET", 4)
    rng, labels = random.Random(1), {}
    for _ in range(600):
        tokens = frozenset(rng.sample("abcdefghijkl", rng.randint(2, 7)))
        labels[tokens] = (
            tokens >= set("ab") or tokens >= set("cde") or rng.random() < 0.05
        )

    candidates = {}
    for rule in (
        frozenset(items)
        for size in (1, 2, 3)
        for items in itertools.combinations("abcdefghijkl", size)
    ):
        matched = [unwanted for tokens, unwanted in labels.items() if rule <= tokens]
        if sum(matched) >= 10 and sum(matched) / len(matched) >= 0.9:
            candidates[rule] = sum(matched), sum(matched) / len(matched)
    minimal = {
        rule: metrics
        for rule, metrics in candidates.items()
        if not any(other < rule for other in candidates)
    }
    assert {frozenset("ab"), frozenset("cde")} <= set(minimal)

    rows = [
        ("x:///" + "/".join(sorted(tokens)), unwanted)
        for tokens, unwanted in labels.items()
    ]
    labelled = table(
        as_if_large,
        LABELLED_URLS_SCHEMA,
        [*rows, *rows[:50], (None, True), ("x:///a/b/z", None)],
    )
    rules = mine_url_rules(
        with_conflicting_columns(labelled), MiningSettings(min_urls=10)
    )
    actual = {
        frozenset(token[-1] for token in row.tokens): row[2:] for row in rules.collect()
    }
    assert actual == minimal

    urls = ["x://h/B/z/a", "x://a/b", "x://h/c/d", "x://h/e/d/c", "x://org/fr/a/b"]
    classified = judge_urls(make_pages(as_if_large, enumerate(urls)), rules, SITE_RULES)
    verdicts = ["block", "allow", "allow", "block", "allow"]
    assert_rows(classified.select("page_id", "verdict"), enumerate(verdicts))


def test_long_template_in_a_third_of_urls_yields_one_rule(spark):
    template = "/".join(map("".join, itertools.product("abcdefgh", repeat=2)))
    rows = [(f"x://h/{i}/{template * (i % 3 == 0)}", i % 3 == 0) for i in range(90)]
    (rule,) = mine_url_rules(table(spark, LABELLED_URLS_SCHEMA, rows)).collect()
    assert (len(rule.tokens), rule.support, rule.confidence) == (64, 30, 1.0)


def test_single_url_with_many_frequent_tokens_yields_no_spurious_rules(spark):
    tokens = list(map("".join, itertools.product("abcdefghi", repeat=2)))
    rows = [(f"x:///{token}/{i}", i % 2 == 0) for token in tokens for i in range(40)]
    rows += [(f"x:///aa/ii/{i}", True) for i in range(4)] + [
        ("x:///" + "/".join(tokens), True)
    ]
    (rule,) = mine_url_rules(table(spark, LABELLED_URLS_SCHEMA, rows)).collect()
    assert (sorted(rule.tokens), rule.support, rule.confidence) == (
        ["path:aa", "path:ii"],
        5,
        1.0,
    )
