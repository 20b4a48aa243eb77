"""Test glob matching against equivalent regular expressions, and URL filtering against hand-written verdicts."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargegrid.llm.queries import URL_RULES
from chargegrid.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from chargegrid.llm.wildcards import GlobSet, escape
from tests.helpers import collect_dicts
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns

# Glob fragments mapped to their equivalent regular expressions.
GLOB_PARTS = {"?": "[^/]", "*b": "[^/]*b", "**a": ".*a", "\\*": r"\*"} | {
    part: part for part in (*"aé/", "ab" * 20)
}
GLOB_SUFFIXES = {"": "", "*": "[^/]*", "**": ".*"}
PATTERNS = st.tuples(
    st.lists(st.sampled_from(list(GLOB_PARTS)), max_size=4),
    st.sampled_from(list(GLOB_SUFFIXES)),
)


def get_url_verdicts(spark, urls, rules=URL_RULES, **options):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string"),
        "host",
        "rule",
        "fields",
    )
    rows = collect_dicts(apply_url_rules(pages_df, rules, **options))
    assert_columns_preserved(rows, "fields")
    return [(row["host"], row["path"], row["rule"], row["verdict"]) for row in rows]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(PATTERNS, max_size=40),
    st.lists(
        st.lists(st.sampled_from([*"abé/*🙂", "ab" * 20]), max_size=5).map("".join),
        max_size=20,
    ),
)
def test_glob_set_returns_first_matching_pattern(patterns, texts):
    glob_set = GlobSet(["".join(parts) + suffix for parts, suffix in patterns])
    regexes = [
        "".join(map(GLOB_PARTS.get, parts)) + GLOB_SUFFIXES[suffix]
        for parts, suffix in patterns
    ]
    expected = [
        next((i for i, regex in enumerate(regexes) if re.fullmatch(regex, text)), -1)
        for text in texts
    ]
    assert glob_set.first_match(texts).tolist() == expected


def test_glob_set_handles_thousands_of_patterns():
    names = [f"host-{i}?*" for i in range(3000)]
    assert GlobSet(list(map(escape, names))).first_match(
        [*names, "host-1ab"]
    ).tolist() == [*range(3000), -1]


def test_applies_longest_rule_matching_host_or_parent_domain(spark, any_corpus_size):
    long_path = "/en/" + "x" * 10**6
    cases = [
        ("http://net/", ("net", "/", "net/", BLOCK)),
        (
            "https://A.Example.NET/en/1?q#f",
            ("a.example.net", "/en/1", "example.net/en/", ALLOW),
        ),
        ("https://example.net/EN/", ("example.net", "/EN/", "net/", BLOCK)),
        ("https://notexample.net/en/", ("notexample.net", "/en/", "net/", BLOCK)),
        (
            "https://example.net" + long_path,
            ("example.net", long_path, "example.net/en/", ALLOW),
        ),
        ("http://a.net?to=/", ("a.net", "", None, BLOCK)),
        ("http://a.net:80/", ("a.net:80", "/", None, BLOCK)),
        ("http://planet/", ("planet", "/", None, ALLOW)),
        ("http://a.com/b.net/x://c.net/", ("a.com", "/b.net/x://c.net/", None, ALLOW)),
        (
            "://É.example.com/de/\n",
            ("É.example.com", "/de/\n", "example.com/de/", BLOCK),
        ),
        *[(url, ("", "", None, ALLOW)) for url in (None, None, "", "example.net/en/")],
    ]
    assert get_url_verdicts(spark, [url for url, _ in cases]) == [
        verdict for _, verdict in cases
    ]


def test_non_canonical_urls_get_verdict_of_normalised_url(spark):
    blocked = [
        "a.net",
        "a.net:80/x",
        "a.net./x",
        "me@a.n%45t/",
        "a.net\\@b.com/",
        "example.com/%64e/x",
    ]
    blocked += [
        "example.com/en/../de/x",
        "example.com//./de/x",
        "example.com/../de/x/..",
    ]
    allowed = [
        "example.net:443/en/",
        "a.net@b.com/",
        "example.com/%64e",
        "example.com:80/de/../en/",
        "[::1]:80",
    ]
    verdicts = [
        row[2:]
        for row in get_url_verdicts(
            spark, [f"http://{url}" for url in blocked + allowed]
        )
    ]
    assert verdicts == [(None, BLOCK)] * len(blocked) + [(None, ALLOW)] * len(allowed)


def test_rules_support_wildcards_and_block_wins_ties(spark):
    rules = [
        UrlRule(ALLOW, "*-win.org"),
        UrlRule(BLOCK, "Bet-*.org"),
        UrlRule(ALLOW, "com", "/??/**.pdf"),
    ]
    urls = [
        "x://m.bet-win.org/",
        "x://we-win.org/",
        "x://a.com/en/b/c.pdf",
        "x://a.com/e/b/c.pdf",
    ]
    verdicts = [row[2:] for row in get_url_verdicts(spark, urls, rules, default=BLOCK)]
    assert verdicts == [
        ("Bet-*.org/", BLOCK),
        ("*-win.org/", ALLOW),
        ("com/??/**.pdf", ALLOW),
        (None, BLOCK),
    ]


def test_handles_empty_rules_and_empty_input(spark):
    assert get_url_verdicts(spark, ["http://a.net/"], []) == [
        ("a.net", "/", None, ALLOW)
    ]
    assert get_url_verdicts(spark, []) == []


def test_rejects_malformed_rule(spark):
    with pytest.raises(ValueError, match="not a valid rule"):
        get_url_verdicts(spark, [], [UrlRule(BLOCK, "example.net/en")])
