import re
from collections import defaultdict
from itertools import combinations, product

import pytest

from conclave.llm import url_filter
from conclave.llm.queries import SITE_RULES
from conclave.runtime.workspace import create_small_dataframe
from tests.llm.samples import with_conflicting_columns

MINING_CONFIG = url_filter.RuleMiningConfig(
    min_support=0.05, min_confidence=0.9, max_tokens=2
)

# Synthetic URLs. "casino" is always blocked; "free" and "prizes" are blocked only in combination.
LABELLED_URLS = [
    (
        f"https://{first}-{second}.{tld}/{directory}/{page_id}",
        "block" if is_blocked else "allow",
    )
    for first, second, tld, directory, page_id in product(
        ["free", "daily", "casino"],
        ["prizes", "news"],
        ["test", "invalid"],
        ["home", "shop"],
        range(3),
    )
    for is_blocked in [first == "casino" or (first, second) == ("free", "prizes")]
]


def labels(rows):
    return create_small_dataframe("url string, verdict string", rows).coalesce(2)


@pytest.fixture(scope="module")
def rules():
    noisy_rows = [
        (None, "block"),
        ("https://daily-news.test/", None),
        *[LABELLED_URLS[-1]] * 500,
    ]
    return url_filter.mine_rules(labels(LABELLED_URLS + noisy_rows), MINING_CONFIG)


def test_mined_rules_match_brute_force(rules):
    prefixes = ["host", "host", "tld", "path"]
    baskets = [
        ({f"{p}:{w}" for p, w in zip(prefixes, re.findall("[a-z]+", url)[1:])}, v)
        for url, v in LABELLED_URLS
    ]
    candidates = {}
    for size, verdict in product((1, 2), url_filter.VERDICTS):
        for tokens in combinations(
            sorted(set().union(*(basket for basket, _ in baskets))), size
        ):
            matches = [
                label == verdict for basket, label in baskets if basket >= set(tokens)
            ]
            if sum(matches) >= 5 and sum(matches) / len(matches) >= 0.9:
                candidates[tokens, verdict] = sum(matches) / len(baskets), sum(
                    matches
                ) / len(matches)
    minimal_rules = {
        (t, v): metrics
        for (t, v), metrics in candidates.items()
        if not any(((x,), v) in candidates for x in t if t[1:])
    }
    assert {
        (tuple(sorted(row.tokens)), row.verdict): row[2:] for row in rules.collect()
    } == minimal_rules
    assert (("host:free", "host:prizes"), "block") in minimal_rules


def test_site_list_takes_precedence_over_mined_rules(spark, rules):
    expected = [
        (
            "HTTP://WWW.Example.NET/en/Page?x=/y#z",
            "www.example.net",
            "/en/Page",
            "example.net/en/",
            "allow",
        ),
        (
            "http://casino.example.net/en/",
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("x://net/a://b.org/fr/", "net", "/a://b.org/fr/", "net/", "block"),
        ("https://É.example.com:80/de/", "É.example.com:80", "/de/", None, "allow"),
        (
            "https://prizes.free.example/" + "a/" * 9000,
            "prizes.free.example",
            "/" + "a/" * 9000,
            None,
            "block",
        ),
        ("https://free.example/prizes", "free.example", "/prizes", None, "allow"),
        ("https://my-casino7.example#net/", "my-casino7.example", "", None, "block"),
        ("https://my-casino7.example#net/", "my-casino7.example", "", None, "block"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = create_small_dataframe(
        "page_id long, url string", enumerate(row[0] for row in expected)
    ).coalesce(2)
    classified_df = url_filter.classify_pages(
        with_conflicting_columns(pages_df),
        url_filter.create_site_list(spark, SITE_RULES),
        rules,
    )
    actual_df = classified_df.orderBy("page_id").select(
        "url", "host", "path", "rule", "verdict"
    )
    assert [
        tuple(row) for row in actual_df.collect()
    ] == expected and "token" in classified_df.columns


def test_long_frequent_urls_avoid_combinatorial_explosion():
    path = "/".join("".join(pair) for pair in combinations("abcdefghijkl", 2))
    labelled_df = labels(
        [(f"https://spam.test/{path}/{page_id}", "block") for page_id in range(10)]
        + LABELLED_URLS
    )
    config = url_filter.RuleMiningConfig(max_tokens=1, basket_tokens=6)
    assert any(
        row.tokens == ["path:kl"]
        for row in url_filter.mine_rules(labelled_df, config).collect()
    )


@pytest.mark.parametrize("basket_tokens", [4, 12])
def test_mined_rules_match_brute_force_for_long_urls(spark, basket_tokens):
    # Synthetic pages. Colour and shape are only predictive jointly; individually, each template word is more informative.
    template, pages = [f"part{letter}" for letter in "abcdefghijklmn"], []
    for colour, shape in product(["red", "blue"], ["ring", "cube"]):
        pages += [
            (
                [*template, colour, shape],
                "block" if (colour == "red") == (shape == "ring") else "allow",
            )
        ] * 6
    for bits in product(range(2), repeat=3):
        words = [
            pair[bit]
            for pair, bit in zip([("up", "down"), ("in", "out"), ("on", "off")], bits)
        ]
        pages += [([*template, *words], url_filter.VERDICTS[sum(bits) % 2])] * 5
    # The pair ("free", "prizes") reaches minimum support only when counted across both long and short URLs.
    pages += [([*template, "free", "prizes"], "block")] * 2 + [
        (["free", "prizes"], "block")
    ] * 3
    pages += [([word], "allow") for word in ("free", "prizes", "news")] * 8

    verdicts_by_itemset = defaultdict(list)
    for (words, verdict), size in product(pages, (1, 2, 3)):
        for tokens in combinations(
            ["host:site", "tld:test", *(f"path:{word}" for word in words)], size
        ):
            verdicts_by_itemset[frozenset(tokens)].append(verdict)
    candidates = {
        (tokens, verdict): (match_count / len(pages), match_count / len(verdicts))
        for (tokens, verdicts), verdict in product(
            verdicts_by_itemset.items(), url_filter.VERDICTS
        )
        if (match_count := verdicts.count(verdict)) >= 5
        and match_count / len(verdicts) >= 0.8
    }
    expected = {
        (tokens, verdict): metrics
        for (tokens, verdict), metrics in candidates.items()
        if not any(
            t < tokens and v == verdict and metrics[1] < confidence + 0.02
            for (t, v), (_, confidence) in candidates.items()
        )
    }

    rows = [
        (f"https://site.test/{'/'.join(words)}/{i}", verdict)
        for i, (words, verdict) in enumerate(pages)
    ]
    rules_df = url_filter.mine_rules(
        labels(rows), url_filter.RuleMiningConfig(basket_tokens=basket_tokens)
    )
    assert {
        (frozenset(row.tokens), row.verdict): row[2:] for row in rules_df.collect()
    } == expected
    assert (
        rules_df.count() == len(expected)
        and (frozenset({"path:free", "path:prizes"}), "block") in expected
    )
    classified_df = url_filter.classify_pages(
        labels(rows), url_filter.create_site_list(spark, []), rules_df
    )
    assert {row.url: row.verdict for row in classified_df.collect()} == dict(rows)


def test_empty_tables(spark):
    rules_df = url_filter.mine_rules(labels([]))
    assert (
        rules_df.count()
        == url_filter.classify_pages(
            labels([]), url_filter.create_site_list(spark, []), rules_df
        ).count()
        == 0
    )
