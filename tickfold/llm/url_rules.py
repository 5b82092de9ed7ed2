"""Filter URLs using manual rules and association rules mined from labelled URLs.

FP-growth finds frequent itemsets of URL tokens. Itemsets that predict blocking with enough support
and confidence become rules, which are matched through an inverted index. No Python runs on
executors.

FP-growth enumerates all 2 ** n subsets of a repeated URL's n tokens. When URLs are too long for
that, a level-wise search finds the same rules, pruning candidates that cannot become a rule.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    arrays_overlap,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tickfold.functions.columns import ascii_lower
from tickfold.llm.corpus import build_lookup, read_corpus
from tickfold.operators.joins import Lookup
from tickfold.sources.tables import empty_table
from tickfold.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_RULE = "tokens array<string>, confidence double, n_blocked bigint"

# Maximum basket size for FP-growth. This only selects the algorithm and does not affect the rules.
_SHORT_BASKET = 10


class ListedRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str


SITE_POLICY = (
    ListedRule(BLOCK, "net", "/"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)

# Keywords that flag a host as blocked, used to bootstrap labels for an unlabelled crawl.
SEED_WORDS = ("ads", "adult", "bets", "casino", "pills", "poker", "porn", "spam")

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct tokens, prefixed by component: ``host:shop``, ``path:cart``."""
    prefixed = (
        regexp_replace(lower(_url_part(url, n)), r"[^\p{L}\p{N}]+|^", f" {component}:")
        for n, component in enumerate(("host", "path", "query"), 1)
    )
    return array_distinct(regexp_extract_all(concat(*prefixed), lit(r"(\w+:[^ ]+)")))


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.001,
    min_count: int = 3,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Mine association rules of the form ``tokens => block`` from ``labelled`` (url, blocked).

    A rule must cover a ``min_support`` fraction of the labelled URLs and at least ``min_count`` of
    them, reach ``min_confidence``, and contain no shorter rule. All such rules are found,
    regardless of the number of tokens in a rule or URL.

    Returns tokens, rarest (the token used as the rule's index key), confidence and n_blocked.
    Rows with a null label are dropped. The result is empty if no URLs are blocked.
    """
    examples = materialize(
        labelled.filter("blocked IS NOT NULL").select(
            monotonically_increasing_id().alias("example"),
            url_tokens(col("url")).alias("own"),
            "blocked",
        )
    )
    min_blocked = max(min_count, math.ceil(min_support * examples.count()), 1)
    occurrences = examples.select("example", "blocked", explode("own").alias("token"))
    frequent = _frequent_tokens(occurrences, min_blocked)

    # A single-token rule cannot be part of another minimal rule, and each group of equivalent
    # tokens needs only one representative in the search.
    is_confident = col("confidence") >= min_confidence
    rules = frequent.filter(is_confident).select(
        array("token").alias("tokens"), "confidence", "n_blocked"
    )
    representatives = frequent.filter(~is_confident).filter("token = leader")
    baskets = materialize(
        Lookup(representatives, ["token"])
        .join(occurrences, "left_semi")
        .groupBy("example", "blocked")
        .agg(sort_array(collect_list("token")).alias("items"))
        .drop("example")
    )
    max_basket_size = _max_array_size(baskets, "items")
    if max_basket_size > _SHORT_BASKET:
        multi_token_rules = _search_by_levels(
            baskets, representatives, min_blocked, min_confidence
        )
    elif max_basket_size > 1:
        multi_token_rules = _search_by_fp_growth(
            baskets, representatives, min_blocked, min_confidence
        )
    else:
        multi_token_rules = empty_table(labelled.sparkSession, _RULE)
    return _with_rarest_token(
        rules.unionByName(
            _expand_equivalent_tokens(materialize(multi_token_rules), frequent)
        ),
        frequent,
    )


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, listed_rules: Sequence[ListedRule] = ()
) -> DataFrame:
    """Classify each row of ``pages`` (page_id, url) as allowed or blocked.

    The longest match in ``listed_rules`` takes precedence, with ties going to block. If none
    matches, a URL is blocked if it matches any of ``mined_rules`` and allowed otherwise. Returns
    page_id, host, path, rule, verdict, and the highest-confidence mined_rule with its confidence.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. URLs are never
    truncated for matching. Duplicate rows and rows with a null ID each get a verdict. Other columns
    are ignored, and empty input produces an empty result.
    """
    urls = pages.select("page_id", coalesce("url", lit("")).alias("url"))
    best_rule = F.max(
        struct("confidence", "n_blocked", array_join("tokens", " ").alias("name"))
    )
    matches = (
        _fits(urls.select("url", url_tokens(col("url")).alias("own")), mined_rules)
        .groupBy("url")
        .agg(
            best_rule["name"].alias("mined_rule"),
            best_rule["confidence"].alias("confidence"),
        )
    )
    annotated = (
        build_lookup(matches, "url")
        .join(urls, "left")
        .withColumns({"host": url_host(col("url")), "path": url_path(col("url"))})
        .withColumn("listed", _longest_match(listed_rules))
    )
    mined_verdict = when(isnull("mined_rule"), ALLOW).otherwise(BLOCK)
    verdict = coalesce("listed.verdict", mined_verdict).alias("verdict")
    return annotated.select(
        "page_id", "host", "path", "listed.rule", verdict, "mined_rule", "confidence"
    )


def seed_labels(pages: DataFrame, words: Sequence[str] = SEED_WORDS) -> DataFrame:
    """Label each ``url`` as blocked if any of its host tokens is in ``words``."""
    seeds = array(*(lit(f"host:{word}") for word in words))
    return pages.select(
        "url", arrays_overlap(url_tokens(col("url")), seeds).alias("blocked")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page by the site policy, falling back to rules mined from seed labels."""
    pages = read_corpus(spark, data_dir, "pages")
    return classify_urls(pages, mine_rules(seed_labels(pages)), SITE_POLICY)


def _url_part(url: Column, group_idx: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS, group_idx), lit(""))


def _max_array_size(rows: DataFrame, name: str) -> int:
    return rows.agg(F.max(size(name))).first()[0] or 0


def _confidence() -> Column:
    return (col("n_blocked") / (col("n_blocked") + col("n_allowed"))).alias(
        "confidence"
    )


def _label_counts() -> list[Column]:
    blocked = col("blocked")
    return [count_if(blocked).alias("n_blocked"), count_if(~blocked).alias("n_allowed")]


def _frequent_tokens(occurrences: DataFrame, least: int) -> DataFrame:
    """Return tokens found in ``least`` or more blocked URLs, with label counts and confidence.

    Tokens are equivalent if they occur in exactly the same URLs, as detected by a 128-bit hash of
    the example IDs. ``leader`` is the representative of each token's equivalence class.
    """
    hashes = (bit_xor(xxhash64(lit(seed), "example")) for seed in (0, 1))
    counts = occurrences.groupBy("token").agg(
        *_label_counts(), struct(*hashes).alias("urls")
    )
    representative = F.min("token").over(Window.partitionBy("urls")).alias("leader")
    frequent = counts.filter(col("n_blocked") >= least)
    return materialize(
        frequent.select(
            "token", representative, "n_blocked", "n_allowed", _confidence()
        )
    )


def _search_by_fp_growth(
    baskets: DataFrame, representatives: DataFrame, least: int, min_confidence: float
) -> DataFrame:
    """Mine minimal rules from small ``baskets`` by enumerating all frequent itemsets."""
    n_baskets = baskets.count()
    label = array_compact(array(when(col("blocked"), BLOCK)))
    fp_growth = FPGrowth(
        minSupport=(least - 0.5) / n_baskets, minConfidence=min_confidence
    )
    model = fp_growth.fit(baskets.select(concat("items", label).alias("items")))
    block_rules = model.associationRules.filter(col("consequent")[0] == BLOCK).select(
        sort_array("antecedent").alias("tokens"),
        "confidence",
        F.round(col("support") * n_baskets).cast("bigint").alias("n_blocked"),
    )
    return _minimal_rules(_with_rarest_token(block_rules, representatives)).drop(
        "rarest"
    )


def _search_by_levels(
    baskets: DataFrame, representatives: DataFrame, least: int, min_confidence: float
) -> DataFrame:
    """Mine minimal rules from ``baskets`` of any size with an Apriori-style level-wise search.

    An itemset is extended only if it is frequent, is not yet a rule, and each of its tokens
    excludes an allowed URL that the other tokens match. A token that excludes none can be dropped
    from any rule without lowering its confidence.
    """
    rules = empty_table(baskets.sparkSession, _RULE)
    frontier = representatives.select("token", "n_allowed")
    basket_counts = materialize(baskets.groupBy("items").agg(*_label_counts()))
    candidates = basket_counts.select("*", posexplode("items").alias("place", "name"))
    pos = col("place")
    last_pos = size("items") - 1
    is_confident = _confidence() >= min_confidence
    while not frontier.isEmpty():
        previous_level = Lookup(frontier.toDF("name", "n_allowed_before"), ["name"])
        candidates = (
            previous_level.join(candidates.filter(pos < last_pos), "left_semi")
            .withColumn("place", explode(sequence(pos + 1, last_pos)))
            .withColumn("name", concat_ws(" ", "name", get("items", pos)))
        )
        subsets = (
            candidates.groupBy("name")
            .agg(
                *(F.sum(column).alias(column) for column in ("n_blocked", "n_allowed"))
            )
            .filter(col("n_blocked") >= least)
            .withColumn("tokens", split("name", " "))
            .withColumn("left_out", explode("tokens"))
            .withColumn(
                "name", array_join(array_remove("tokens", col("left_out")), " ")
            )
        )
        level = materialize(
            previous_level.join(subsets)
            .filter("n_allowed < n_allowed_before")
            .groupBy("tokens", "n_blocked", "n_allowed")
            .count()
            .filter(col("count") == size("tokens"))
        )
        rules = rules.union(
            level.filter(is_confident).select("tokens", _confidence(), "n_blocked")
        )
        frontier = level.filter(~is_confident).select(
            array_join("tokens", " "), "n_allowed"
        )
    return rules


def _expand_equivalent_tokens(rules: DataFrame, frequent: DataFrame) -> DataFrame:
    """Expand each rule's representative tokens into every combination of equivalent tokens."""
    equivalents = Lookup(frequent.select("leader", "token"), ["leader"])
    expanded = rules.withColumn("chosen", array().cast("array<string>"))
    for pos in range(_max_array_size(rules, "tokens")):
        joined = equivalents.join(
            expanded.withColumn("leader", get("tokens", pos)), "left"
        )
        expanded = joined.select(
            *rules.columns, array_append("chosen", col("token")).alias("chosen")
        )
    return expanded.withColumn("tokens", sort_array(array_compact("chosen"))).drop(
        "chosen"
    )


def _with_rarest_token(rules: DataFrame, frequent: DataFrame) -> DataFrame:
    """Add the ``rarest`` token of each rule."""
    counts = Lookup(
        frequent.selectExpr("token", "n_blocked + n_allowed AS n_urls"), ["token"]
    )
    return materialize(
        counts.join(rules.withColumn("token", explode("tokens")))
        .groupBy(*rules.columns)
        .agg(F.min(struct("n_urls", "token"))["token"].alias("rarest"))
        .select("tokens", "rarest", "confidence", "n_blocked")
    )


def _fits(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose tokens are a subset of the row's ``own`` array.

    Each rule is indexed only by its rarest token, which avoids join fan-out on common tokens.
    """
    index = build_lookup(
        rules.withColumn("tokens", array_join("tokens", " ")), "rarest"
    )
    candidates = index.join(rows.withColumn("rarest", explode("own")))
    candidates = candidates.withColumn("tokens", split("tokens", " "))
    return candidates.filter(size(array_except("tokens", "own")) == 0)


def _minimal_rules(rules: DataFrame) -> DataFrame:
    """Drop rules whose tokens are a strict superset of another rule's."""
    redundant = _fits(rules.select(col("tokens").alias("own")), rules).filter(
        "tokens != own"
    )
    return rules.join(
        redundant.select(col("own").alias("tokens")), "tokens", "left_anti"
    )


def _longest_match(listed_rules: Sequence[ListedRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest host and path match, or null if none."""
    best_match = lit(None).cast("struct<rule: string, verdict: string>")
    dotted_host = concat(lit("."), col("host"))
    for verdict, host, path in sorted(
        listed_rules, key=lambda r: (len(r.host + r.path), r)
    ):
        is_match = dotted_host.endswith(f".{host}") & col("path").startswith(path)
        outcome = struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict"))
        best_match = when(is_match, outcome).otherwise(best_match)
    return best_match
