"""Classify URLs by curated rules, falling back to association rules mined from labelled URLs.

Uses only DataFrame operations and Spark's built-in FP-growth, so no Python runs on executors.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_sort,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tickerlake.llm.corpus import store, unique_column_name
from tickerlake.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query of a URL.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_TOKENS_PER_BLOCK = 3


class DomainRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (first `://` up to `/`, `?` or `#`); empty if missing."""
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, up to `?` or `#`; empty if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the URL's distinct tokens, prefixed by component, e.g. `host:casino` or `path:de`."""

    def tokenize_part(part: str, group: int) -> Column:
        words = regexp_extract_all(
            _ascii_lower(_extract_url_part(url, group)), lit(_WORD_PATTERN), 0
        )
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def mine_url_rules(
    labelled_df: DataFrame,
    min_support: float = 0.001,
    min_urls: int = 20,
    min_confidence: float = 0.8,
    rule_tokens: int = 3,
) -> DataFrame:
    """Mine rules (`tokens`, `verdict`, `confidence`, `support`) from `url` and `verdict` rows.

    Each association rule has up to `rule_tokens` tokens. It must hold for at least `min_urls`
    distinct labelled URLs and meet `min_support` and `min_confidence`. The search is exhaustive
    regardless of URL length: FP-growth generates candidate itemsets, and an inverted index counts
    their matching URLs. A rule is pruned as redundant if a rule with a proper subset of its tokens
    gives the same verdict with equal or higher confidence.

    Rows with a null URL or a verdict other than `allow` or `block` are ignored, and the rest are
    deduplicated. Returns no rules if there are too few labels.
    """
    if rule_tokens < 1:
        raise ValueError("rule_tokens must be positive")
    examples_df = (
        labelled_df.select("url", "verdict")
        .dropna()
        .filter(col("verdict").isin(ALLOW, BLOCK))
    )
    examples_df = store(examples_df.distinct())
    n_urls = examples_df.count()
    min_count = max(min_urls, min_support * n_urls, 1)
    examples_df = store(_filter_frequent_tokens(examples_df, min_count))
    itemsets_df = store(_mine_frequent_itemsets(examples_df, min_count, rule_tokens))

    matches_df = _join_matching_rules(
        examples_df.groupBy("tokens", "verdict").count(), itemsets_df
    )
    counts_df = matches_df.groupBy("rule.tokens", "verdict").agg(
        F.sum("count").alias("n")
    )
    confidence = col("n") / F.sum("n").over(Window.partitionBy("tokens"))
    rules_df = counts_df.withColumns(
        {"confidence": confidence, "support": col("n") / n_urls}
    )
    meets_thresholds = (col("n") >= min_count) & (col("confidence") >= min_confidence)
    rules_df = store(rules_df.filter(meets_thresholds).drop("n"))
    redundant_df = _join_matching_rules(rules_df, rules_df).filter(
        "size(rule.tokens) < size(tokens) AND rule.verdict = verdict "
        "AND rule.confidence >= confidence"
    )
    return store(
        rules_df.join(
            redundant_df.select("tokens", "verdict"), ["tokens", "verdict"], "anti"
        )
    )


def classify_urls(
    pages_df: DataFrame,
    mined_rules_df: DataFrame,
    domain_rules: Sequence[DomainRule] = (),
    default: str = ALLOW,
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, `verdict` and the matching rules.

    The longest match in `domain_rules` takes precedence and is recorded in `rule`. Otherwise the
    highest-confidence match in `mined_rules_df` applies, with its tokens in `mined_rule`. Ties are
    broken by higher support, then in favour of blocking. Unmatched URLs get the `default` verdict.

    A null URL, or one without `://`, has an empty host and path and matches no mined rule.
    Duplicate rows are preserved, and output columns overwrite input columns of the same name.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    join_key = unique_column_name(pages_df, "address")
    urls_df = (
        pages_df.select(url.alias("url"))
        .distinct()
        .withColumn("tokens", url_tokens(col("url")))
    )
    priority = struct("rule.confidence", "rule.support", "rule.verdict", "rule.tokens")
    best_rules_df = (
        _join_matching_rules(urls_df, mined_rules_df)
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
    )
    best_rules_df = best_rules_df.select("url", "best.verdict", "best.tokens").toDF(
        join_key, "verdict", "mined_rule"
    )

    pages_df = pages_df.drop("verdict", "mined_rule").withColumn(join_key, url)
    classified_df = join_lookup(pages_df, store(best_rules_df), join_key, "left").drop(
        join_key
    )
    classified_df = classified_df.withColumns(
        {"host": url_host(url), "path": url_path(url)}
    )
    matched_rule = _longest_matching_rule(domain_rules)
    verdict = coalesce(matched_rule["verdict"], col("verdict"), lit(default))
    return classified_df.withColumns({"rule": matched_rule["rule"], "verdict": verdict})


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(domain_rules: Sequence[DomainRule]) -> Column:
    matched_rule = lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, host, path in sorted(
        domain_rules, key=lambda rule: len(rule.host + rule.path)
    ):
        host_matches = (col("host") == host) | col("host").endswith(f".{host}")
        rule_struct = struct(
            lit(host + path).alias("rule"), lit(verdict).alias("verdict")
        )
        matched_rule = when(
            host_matches & col("path").startswith(path), rule_struct
        ).otherwise(matched_rule)
    return matched_rule


def _filter_frequent_tokens(examples_df: DataFrame, min_count: float) -> DataFrame:
    """Return each URL's `verdict` and frequent `tokens`, dropping URLs with no frequent token."""
    exploded_df = examples_df.withColumn("token", explode(url_tokens(col("url"))))
    frequent_df = (
        exploded_df.groupBy("token")
        .count()
        .filter(col("count") >= min_count)
        .select("token")
    )
    by_url = join_lookup(exploded_df, store(frequent_df), "token", "semi").groupBy(
        "url", "verdict"
    )
    return by_url.agg(sort_array(collect_list("token")).alias("tokens")).drop("url")


def _mine_frequent_itemsets(
    examples_df: DataFrame, min_count: float, rule_tokens: int
) -> DataFrame:
    """Return candidate itemsets of up to `rule_tokens` `tokens`.

    The result is a superset of the itemsets shared by `min_count` URLs with the same verdict.
    """
    baskets_df = store(_build_baskets(examples_df, rule_tokens))
    n_baskets = baskets_df.count()
    if not n_baskets:
        return examples_df.select("tokens")
    # FP-growth rounds its minimum count up; the epsilon keeps float error from raising it by one.
    itemsets_df = (
        FPGrowth(minSupport=(min_count - 1e-6) / n_baskets).fit(baskets_df).freqItemsets
    )
    verdicts = lit([ALLOW, BLOCK])
    tokens = array_sort(array_except("items", verdicts)).alias("tokens")
    candidates_df = itemsets_df.filter(arrays_overlap("items", verdicts)).select(tokens)
    return candidates_df.filter(size("tokens").between(1, rule_tokens)).distinct()


def _build_baskets(examples_df: DataFrame, rule_tokens: int) -> DataFrame:
    """Build bounded `items` baskets covering a URL's verdict with any `rule_tokens` of its tokens.

    FP-growth enumerates all 2^n subsets of a frequent n-token itemset. To bound n, a URL's tokens
    are split into blocks, and each combination of `rule_tokens` blocks forms a basket. Most URLs
    produce a single basket.
    """
    n_blocks = greatest(ceil(size("tokens") / _TOKENS_PER_BLOCK), lit(rule_tokens))
    block_tokens = F.slice(
        "tokens", col("block") * _TOKENS_PER_BLOCK + 1, _TOKENS_PER_BLOCK
    )
    baskets_df = examples_df.withColumns({"items": array("verdict"), "block": lit(-1)})
    for n_remaining in range(rule_tokens, 0, -1):
        candidate_blocks = sequence(
            col("block") + 1, n_blocks.cast("int") - n_remaining
        )
        baskets_df = baskets_df.withColumn("block", explode(candidate_blocks))
        baskets_df = baskets_df.withColumn("items", concat("items", block_tokens))
    return baskets_df.select("items")


def _join_matching_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each row to every `rule` whose tokens are a subset of the row's `tokens`.

    The inverted index keys each rule on a single token, the one used by the fewest rules. A row is
    therefore compared only with rules indexed under its own tokens, and with each of them once.
    """
    postings_df = rules_df.select(
        struct("*").alias("rule"), explode("tokens").alias("token")
    )
    postings_df = join_lookup(
        postings_df, store(postings_df.groupBy("token").count()), "token"
    )
    index_df = postings_df.groupBy("rule").agg(
        F.min(struct("count", "token"))["token"].alias("token")
    )
    candidates_df = join_lookup(
        df.withColumn("token", explode("tokens")), store(index_df), "token"
    )
    return candidates_df.filter(size(array_except("rule.tokens", "tokens")) == 0).drop(
        "token"
    )
