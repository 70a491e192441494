"""Tests for URL classification and rule mining. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpora import lower
from tests.support.compare import assert_same_rows, to_rows
from tickerlake.llm import queries
from tickerlake.llm.url_filter import DomainRule, classify_urls, mine_url_rules


def get_expected_verdict(url):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in queries.URL_LIST
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def make_labelled_urls(seed, num_urls):
    """Yield (url, verdict) pairs that block casino pages and shop pills, with 3% label noise."""
    rng = random.Random(seed)
    for i in range(num_urls):
        host = rng.choice(["casino", "shop", "news", "wiki"])
        topic = rng.choice(["pills", "books", "games"])
        is_blocked = (host == "casino" or (host, topic) == ("shop", "pills")) != (
            rng.random() < 0.03
        )
        yield f"https://{host}.test/{topic}/{seed}{i}", (
            "block" if is_blocked else "allow"
        )


def brute_force_rules(rows, rule_tokens=3):
    """Mine the expected rules from distinct labelled URLs by counting every token combination."""

    def subsets(tokens, max_size):
        return (
            itemset
            for size in range(1, max_size + 1)
            for itemset in combinations(tokens, size)
        )

    counts = Counter()
    for url, verdict in rows:
        host, *path = url.removeprefix("https://").split("/")
        tokens = [f"host:{word}" for word in host.split(".")] + [
            f"path:{word}" for word in path
        ]
        counts.update(
            (itemset, verdict) for itemset in subsets(sorted(tokens), rule_tokens)
        )
    confidences = {
        (tokens, verdict): n / (counts[tokens, "allow"] + counts[tokens, "block"])
        for (tokens, verdict), n in counts.items()
    }
    return [
        (list(tokens), verdict, confidence, counts[tokens, verdict] / len(rows))
        for (tokens, verdict), confidence in confidences.items()
        if counts[tokens, verdict] >= 20 and confidence >= 0.8
        if all(
            confidences[subset, verdict] < confidence
            for subset in subsets(tokens, len(tokens) - 1)
        )
    ]


def test_query_applies_longest_matching_domain_rule(spark, corpus):
    pages = to_rows(
        queries.read_text_table(spark, corpus, "pages").select("page_id", "url")
    )
    verdicts_df = queries.url_verdicts(spark, corpus)
    assert_same_rows(
        verdicts_df.drop("mined_rule"),
        [(page_id, *get_expected_verdict(url)) for page_id, url in pages],
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD", verdicts_df._jdf.queryExecution().toString()
    )


def test_mined_rules_match_brute_force(spark):
    rows = list(make_labelled_urls("a", 600))
    ignored_rows = [
        rows[0],
        (None, "block"),
        ("http://a.test/", None),
        ("http://a.test/", "maybe"),
    ]
    labelled_df = spark.createDataFrame(rows + ignored_rows, ["url", "verdict"])
    assert_same_rows(mine_url_rules(labelled_df), brute_force_rules(rows))


@pytest.mark.parametrize("rule_tokens", [2, 3])
def test_mines_all_rules_from_long_urls_with_individually_uninformative_tokens(
    spark, rule_tokens
):
    rng, rows = random.Random(rule_tokens), []
    for i in range(200):
        first, last = rng.choice("ab"), rng.choice("yz")
        filler = "/".join(f"m{n}" for n in range(24) if rng.random() < 0.9)
        verdict = "block" if first + last in ("ay", "bz") else "allow"
        rows.append((f"https://shop.test/{first}/{filler}/{last}/{i}", verdict))
    expected = brute_force_rules(rows, rule_tokens)
    assert (["path:a", "path:y"], "block", 1.0) in [rule[:3] for rule in expected]
    labelled_df = spark.createDataFrame(rows, ["url", "verdict"])
    assert_same_rows(mine_url_rules(labelled_df, rule_tokens=rule_tokens), expected)


def test_mined_rules_classify_unseen_urls_unless_domain_rule_matches(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.tickerlake.smallGroupRows": 50,
        }
    )
    mined_rules_df = mine_url_rules(
        spark.createDataFrame(make_labelled_urls("a", 600), ["url", "verdict"])
    )
    unseen_df = spark.createDataFrame(make_labelled_urls("b", 300), ["url", "label"])
    assert (
        classify_urls(unseen_df, mined_rules_df).where("verdict = label").count() >= 285
    )

    urls = [
        "http://shop.test/pills",
        "http://casino.test/help/",
        "http://other.example/",
        None,
    ]
    pages_df = spark.createDataFrame(urls, "string").toDF("url")
    classified_df = classify_urls(
        pages_df,
        mined_rules_df,
        [DomainRule("allow", "casino.test", "/help/")],
        "unsure",
    )
    expected = zip(urls, ["block", "allow", "unsure", "unsure"])
    assert_same_rows(classified_df.select("url", "verdict"), expected)
