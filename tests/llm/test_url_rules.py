"""Test rule mining against a brute-force search and URL classification against a reference matcher."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.samples import (
    lowercase_ascii,
    records,
    uses_python_udf,
    stored,
    with_conflicting_columns,
)
from tests.rows import make_dataframe, values
from tickfold.llm import url_rules
from tickfold.llm.url_rules import (
    SEED_WORDS,
    SITE_POLICY,
    ListedRule,
    classify_urls,
    mine_rules,
    url_verdicts,
)
from tickfold.operators.joins import BROADCAST_LIMIT_SETTING

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def split_url(url: str | None) -> tuple[str, str, str]:
    rest = (url or "").partition("://")[2].partition("#")[0]
    location, _, query = rest.partition("?")
    host, slash, path = location.partition("/")
    return lowercase_ascii(host), slash + path, query


def tokenize_url(url: str | None) -> frozenset[str]:
    components = zip(("host", "path", "query"), split_url(url))
    return frozenset(
        f"{component}:{word}"
        for component, text in components
        for word in re.findall(r"[^\W_]+", lowercase_ascii(text))
    )


def match_listed_rule(url: str | None) -> ListedRule | None:
    host, path, _ = split_url(url)
    matching_rules = (
        rule
        for rule in SITE_POLICY
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    )
    return max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )


def generate_labelled_urls(seed: int, n_urls: int) -> list[tuple[str, bool]]:
    """Generate synthetic URLs, labelling lottery hosts and "free" hosts with a "prize" path as blocked."""
    rng, rows = random.Random(seed), []
    for _ in range(n_urls):
        site = rng.choice(["news", "free-maps", "free-games", "shop", "Lottery"])
        section = rng.choice(["prize", "about", "blog"])
        tld = rng.choice(["com", "org"])
        url = f"https://{site}.example.{tld}/{section}/{rng.randrange(10**6)}"
        rows.append(
            (url, site == "Lottery" or (site.startswith("free") and section == "prize"))
        )
    return rows


def pages(spark, rows):
    return with_conflicting_columns(
        make_dataframe(spark, "page_id bigint, url string", list(rows))
    )


@pytest.fixture(scope="module")
def noisy_labels():
    return [
        (url, label != (n % 50 == 0))
        for n, (url, label) in enumerate(generate_labelled_urls(0, 600))
    ]


@pytest.fixture(scope="module")
def mined(spark, noisy_labels):
    labelled_df = make_dataframe(
        spark, LABELLED_URL_SCHEMA, [*noisy_labels, ("http://x/", None)]
    )
    return mine_rules(labelled_df, min_support=0.02)


def brute_force_rules(labels: list[tuple[str, bool]], min_count: int) -> Counter:
    match_counts = Counter()
    blocked_counts = Counter()
    for (url, label), count in Counter(labels).items():
        tokens = tokenize_url(url)
        for size in range(1, len(tokens) + 1):
            for itemset in map(frozenset, combinations(tokens, size)):
                match_counts[itemset] += count
                blocked_counts[itemset] += count * label
    candidates = [
        itemset
        for itemset, n in blocked_counts.items()
        if n >= min_count and n / match_counts[itemset] >= 0.9
    ]
    candidates.sort(key=len)
    return Counter(
        (
            itemset,
            blocked_counts[itemset],
            blocked_counts[itemset] / match_counts[itemset],
        )
        for itemset in candidates
        if not any(other < itemset for other in candidates)
    )


def collect_rule_metrics(rules_df) -> Counter:
    rules = records(rules_df)
    return Counter(
        (frozenset(r["tokens"]), r["n_blocked"], r["confidence"]) for r in rules
    )


def test_rules_are_minimal_itemsets_meeting_support_and_confidence(mined, noisy_labels):
    actual = collect_rule_metrics(mined)
    assert actual == brute_force_rules(noisy_labels, 12)
    assert frozenset({"host:free", "path:prize"}) in {tokens for tokens, *_ in actual}


def test_predictions_match_held_out_labels(spark, mined):
    urls, labels = zip(*generate_labelled_urls(1, 300))
    verdicts = values(
        classify_urls(pages(spark, enumerate(urls)), mined), "page_id", "verdict"
    )
    assert tuple(verdict == "block" for _, verdict in verdicts) == labels


def test_long_repeated_url_does_not_cause_combinatorial_explosion(spark):
    url = "http://spam.test/" + "/".join(f"word{n}" for n in range(500))
    rules = records(
        mine_rules(
            make_dataframe(
                spark, LABELLED_URL_SCHEMA, [(url, True)] * 20 + [(None, True)] * 5
            )
        )
    )
    assert rules and all(len(rule["tokens"]) == 1 for rule in rules)
    assert {rule["tokens"][0] for rule in rules} == tokenize_url(url)


@pytest.fixture(scope="module")
def long_labels():
    """Return synthetic labelled URLs with up to 14 frequent tokens, some of which always co-occur."""
    rng, rows = random.Random(2), []
    for _ in range(60):
        site = rng.choice(["free.gifts", "news"])
        words = rng.sample(["prize/draw", *"abcdefghijkl"], rng.choice([3, 6, 9, 10]))
        is_blocked = (site != "news" and "prize/draw" in words) or {*"abc"} <= {*words}
        rows += [(f"http://{site}.test/{'/'.join(words)}", is_blocked)] * rng.randint(
            1, 4
        )
    return [*rows, *[("http://spam.test/a/b", True)] * 3]


@pytest.mark.parametrize("short_basket", [10, 20], ids=["levels", "fp_growth"])
def test_both_mining_algorithms_match_brute_force_on_long_urls(
    spark, monkeypatch, long_labels, short_basket
):
    monkeypatch.setattr(url_rules, "_SHORT_BASKET", short_basket)
    actual = collect_rule_metrics(
        mine_rules(make_dataframe(spark, LABELLED_URL_SCHEMA, long_labels))
    )
    assert actual == brute_force_rules(long_labels, 3)


@pytest.mark.parametrize("broadcast_limit", [2**20, -1])
def test_finds_pair_rule_among_many_higher_confidence_tokens(spark, broadcast_limit):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, str(broadcast_limit))
    # Synthetic URLs. No filler word forms a rule or always co-occurs with another.
    words = [f"word{n}" for n in range(40)]
    filler = "/".join(words)
    blocked_urls = [f"http://free/prize/{filler}"] * 10 + [
        f"http:///{word}" for word in words
    ]
    allowed_urls = [f"http://free/{filler}", f"http://news/prize/{filler}"] * 2
    allowed_urls += ["http://free/", "http://news/prize"] * 20
    labels = [(url, url in blocked_urls) for url in blocked_urls + allowed_urls]
    rules_df = mine_rules(make_dataframe(session, LABELLED_URL_SCHEMA, labels))
    assert collect_rule_metrics(rules_df) == {
        (frozenset({"host:free", "path:prize"}), 10, 1.0): 1
    }
    classified_df = classify_urls(pages(session, [(1, "http://free/prize")]), rules_df)
    assert values(classified_df, "verdict") == [("block",)]


def test_handles_edge_case_urls_and_applies_longest_listed_rule(spark, mined):
    long_path = "/x" * 50_000 + "/prize"
    english_rule = ("example.net/en/", "allow")
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("lottery.net/en/", "", "", None, "allow"),
        (
            "HTTP://A.Example.NET/en/x?u=http://b/#f",
            "a.example.net",
            "/en/x",
            *english_rule,
        ),
        (
            "http://lottery.example.net/en/",
            "lottery.example.net",
            "/en/",
            *english_rule,
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net?x=/en/", "example.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("://org/fr/\n#x", "org", "/fr/\n", "org/fr/", "allow"),
        ("http://É.example.com:80/de/", "É.example.com:80", "/de/", None, "allow"),
        (f"http://free.io{long_path}", "free.io", long_path, None, "block"),
    ]
    rows = [(n, case[0]) for n, case in enumerate(cases)]
    classified_df = classify_urls(
        pages(spark, [*rows, rows[-1], (None, None)]), mined, SITE_POLICY
    )
    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    actual = values(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert actual == [(None, *cases[0][1:]), *expected, expected[-1]]


def test_block_takes_precedence_when_listed_rules_tie(spark, mined):
    listed_rules = [
        ListedRule("block", "org", "/ab"),
        ListedRule("allow", "x.org", "/"),
    ]
    classified_df = classify_urls(
        pages(spark, [(1, "http://x.org/ab")]), mined, listed_rules
    )
    assert values(classified_df, "rule", "verdict") == [("org/ab", "block")]


def test_sample_follows_site_policy_and_mined_rules_match_only_seeded_hosts(
    spark, sample_dir
):
    result_df = url_verdicts(spark, sample_dir)
    assert not uses_python_udf(result_df)
    urls = {page["page_id"]: page["url"] for page in stored(sample_dir, "pages")}
    classified_rows = records(result_df)
    assert sorted(row["page_id"] for row in classified_rows) == sorted(urls)
    for row in classified_rows:
        rule = match_listed_rule(urls[row["page_id"]])
        assert (row["host"], row["path"]) == split_url(urls[row["page_id"]])[:2]
        assert row["rule"] == (rule and rule.host + rule.path)
        mined_verdict = "block" if row["mined_rule"] else "allow"
        assert row["verdict"] == (rule.verdict if rule else mined_verdict)
        assert not row["mined_rule"] or any(word in row["host"] for word in SEED_WORDS)


def test_empty_tables(spark, mined):
    assert classify_urls(pages(spark, []), mined).isEmpty()
    empty_rules_df = mine_rules(make_dataframe(spark, LABELLED_URL_SCHEMA, []))
    assert values(
        classify_urls(pages(spark, [(1, "http://a/")]), empty_rules_df), "verdict"
    ) == [("allow",)]
