"""Tests for URL rules, using hand-computed cases and comparing indexed matching with brute force."""

import re

import pytest

from nextcover.llm.jobs import SITE_RULES
from nextcover.llm.url_filters import (
    filter_urls,
    index_rules,
    compile_pattern_rules,
    site_rules,
)
from tests.llm.corpus import runs_python


@pytest.fixture
def rules(table):
    def compile_rules(sites=(), patterns=()):
        site_rules_df = site_rules(
            table(sites, "verdict string, host string, path string")
        )
        return site_rules_df.unionByName(
            compile_pattern_rules(table(patterns, "verdict string, pattern string"))
        )

    return compile_rules


def test_parses_host_and_path_and_applies_longest_site_rule(table, rules, staged):
    expected = {
        "https://WWW.Example.ORG/en/12?x=/es/": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://exampleXorg/es/": ("examplexorg", "/es/", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://a.net/b.com/de/#c": ("a.net", "/b.com/de/", None, "allow"),
        "x://É.com/de/\n?u=http://b.org/": ("É.com", "/de/\n", "com/de/", "block"),
        "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
        "http://my-CASINO.com/en/": ("my-casino.com", "/en/", "^casino^", "block"),
        "http://casinos.com/en/": ("casinos.com", "/en/", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "http://com/de/"
        + "x/" * 50_000: ("com", "/de/" + "x/" * 50_000, "com/de/", "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = filter_urls(
        table([(url,) for url in expected], "url string"),
        rules(SITE_RULES, [("block", "^casino^")]),
    )
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in result_df.collect()
    } == expected
    assert not any(map(runs_python, [result_df, *staged]))


def matches_url_pattern(pattern: str, address: str) -> bool:
    prefix = (
        r"([^/?]*\.)?"
        if pattern.startswith("||")
        else "" if pattern.startswith("|") else ".*"
    )
    body = "".join(
        {"*": ".*", "^": "([^a-z0-9]|^|$)"}.get(char, re.escape(char))
        for char in pattern.strip("|")
    )
    return bool(
        re.fullmatch(
            prefix + body + ("" if pattern.endswith("|") else ".*"),
            address,
            re.IGNORECASE,
        )
    )


def test_indexed_matching_agrees_with_brute_force(table, rules, choose, as_if_huge):
    def make_text(symbols: str, max_parts: int) -> str:
        return "".join(
            choose.choices(
                ["ab", "b", "Cd", "7", *symbols], k=choose.randint(2, max_parts)
            )
        )

    patterns = {
        choose.choice(["", "", "|", "||"])
        + make_text("./^^*_+(", 6)
        + choose.choice(["", "", "|"])
        for _ in range(300)
    }
    verdicts = {
        pattern: choose.choice(["allow", "block"]) for pattern in sorted(patterns)
    }
    addresses = [
        f"{make_text('..', 5).lower()}/{make_text('/._+(?', 6)}" for _ in range(300)
    ]
    rules_df = rules(
        patterns=[(verdict, pattern) for pattern, verdict in verdicts.items()]
    )
    results = filter_urls(
        table([(f"http://{address}",) for address in addresses], "url string"), rules_df
    ).collect()
    assert len(results) == len(addresses) and len({row.rule for row in results}) > 30
    for row in results:
        matches = [
            pattern
            for pattern in patterns
            if matches_url_pattern(pattern, row.url.removeprefix("http://"))
        ]
        assert row.rule == max(
            matches,
            key=lambda rule: (len(rule), verdicts[rule] == "allow", rule),
            default=None,
        )


def test_indexes_rule_by_least_frequent_complete_token(table, rules):
    tokens_df = table([("com",)] * 5 + [("example",)] * 3 + [("de",)], "token string")
    rules_df = rules(
        [("block", "example.com", "/de/rare")],
        [("block", "/com/*example/"), ("block", "open")],
    )
    token_by_rule = {
        row.rule: row.token for row in index_rules(rules_df, tokens_df).collect()
    }
    assert token_by_rule == {
        "example.com/de/rare": "de",
        "/com/*example/": "com",
        "open": "",
    }


def test_handles_duplicate_rows_malformed_rules_and_column_name_collisions(
    table, rules, as_if_huge
):
    pages_df = table(
        [(None, "http://a.net/x", 1, 2, 3)] * 50,
        "page_id long, url string, token int, address int, rule int",
    )
    sites = [
        ("block", "a.net", None),
        ("allow", "A.net", ""),
        ("block", None, "/"),
        (None, "a.net", "/x"),
        ("block", "", ""),
    ]
    result_df = filter_urls(
        pages_df, rules(sites, [("block", None), ("block", "")]), default="block"
    )
    assert (
        list(map(tuple, result_df.collect()))
        == [(None, "http://a.net/x", 1, 2, "a.net", "a.net", "/x", "site", "allow")]
        * 50
    )


def test_handles_empty_input_or_empty_rules(table, rules):
    assert filter_urls(table([], "url string"), rules(SITE_RULES)).collect() == []
    assert (
        filter_urls(table([("http://a.net/",)], "url string"), rules(), default="block")
        .first()
        .verdict
        == "block"
    )
