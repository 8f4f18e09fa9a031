"""URL filtering using an allow/block list of hosts and paths, plus association rules mined from labelled URLs.

A matching site list entry takes precedence. Otherwise the mined rules apply: FP-growth finds itemsets of URL tokens
associated with a verdict, and those with enough support and confidence are matched through an inverted index.
No Python runs on the executors.

Each distinct URL is classified once, so duplicate rows get the same verdict at no extra cost. A null URL or one without
``://`` has an empty host and path. Labels and list entries containing nulls are ignored. No rules are mined without
labels, and empty input produces empty output.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    forall,
    get,
    getbit,
    greatest,
    inline,
    isnotnull,
    left,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from conclave.errors import require_choice
from conclave.llm.corpus import sanitize_text
from conclave.runtime.joins import HotKeys, broadcast_if_small
from conclave.runtime.scratch import Scratch
from conclave.runtime.workspace import checkpoint, fresh_name, spread

VERDICTS = ("allow", "block")
URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
WORD_PATTERN = r"\p{L}{2,}"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
LABEL_MARKER = "=>"


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for association rule mining.

    A rule has at most ``max_tokens`` tokens. It must hold for at least ``min_count`` URLs, a ``min_support`` fraction
    of all labelled URLs, and a ``min_confidence`` fraction of those containing its tokens. Its confidence must exceed
    that of every same-verdict rule on a subset of its tokens by ``min_improvement``. FP-growth enumerates every subset
    of a frequent basket, so URLs with more than ``basket_tokens`` frequent tokens are mined level-wise instead. That
    setting only splits the work between the two algorithms and does not affect the resulting rules.
    """

    min_support: float = 0.002
    min_count: int = 5
    min_confidence: float = 0.8
    min_improvement: float = 0.02
    max_tokens: int = 3
    basket_tokens: int = 12


def extract_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing only A-Z."""
    return translate(
        regexp_extract(url, URL_PARTS_PATTERN, 1), LETTERS.upper(), LETTERS
    )


def extract_path(url: Column) -> Column:
    return regexp_extract(url, URL_PARTS_PATTERN, 2)


def tokenize_url(url: Column) -> Column:
    """Return the distinct words in the top-level domain, host, path and query, each prefixed with its component."""

    def extract_tokens(prefix: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(WORD_PATTERN), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    host = extract_host(url)
    tld = substring_index(host, ".", -1)
    name = left(host, length(host) - length(tld))
    query = regexp_extract(url, URL_PARTS_PATTERN, 3)
    parts = (
        extract_tokens("tld", tld),
        extract_tokens("host", name),
        extract_tokens("path", extract_path(url)),
        extract_tokens("query", query),
    )
    return array_distinct(concat(*parts))


def create_site_list(
    spark: SparkSession, entries: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a ``host, path, verdict`` DataFrame from a short list such as ``[("block", "example.com/de/")]``."""
    rows = []
    for verdict, entry in entries:
        require_choice("verdict", verdict, VERDICTS)
        host, slash, path = entry.partition("/")
        rows.append(struct(lit(host), lit(slash + path), lit(verdict)))
    site_array = array(*rows).cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(site_array))


def _match_site_list(urls: DataFrame, sites: DataFrame) -> DataFrame:
    """Return ``url, rule, verdict`` for each URL's longest matching entry, preferring ``block`` on ties."""
    sites = sites.select(
        col("host").alias("site"), col("path").alias("prefix"), "verdict"
    ).dropna()
    sites = sites.filter(col("verdict").isin(*VERDICTS))
    max_depth = sites.agg(F.max(size(split("site", r"\.")))).first()[0] or 1
    url_parts = urls.select(
        "url",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    domains = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_depth + 1)))
    )
    host_matches = url_parts.withColumn("site", explode(domains)).join(
        broadcast_if_small(sites, octet_length("site") + octet_length("prefix")), "site"
    )
    rule = concat("site", "prefix")
    priority = struct(length(rule), "verdict", rule.alias("rule"))
    best_matches = (
        host_matches.filter(startswith("path", "prefix"))
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
    )
    return best_matches.select("url", "best.rule", "best.verdict")


def _distinct_urls(pages: DataFrame) -> DataFrame:
    return pages.select(sanitize_text("url").alias("url")).distinct()


def label_listed_urls(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Return ``url, rule, verdict`` for URLs that match the site list, usable as labels for rule mining."""
    return checkpoint(_match_site_list(_distinct_urls(pages), sites))


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``tokens`` are a subset of the row's ``own`` array.

    The inverted index keys each rule by its first (rarest) token only, so a token shared by all URLs
    produces few candidate rules.
    """
    index = rules.withColumn("token", get("tokens", 0))
    postings = df.withColumn("token", explode("own"))
    candidates = postings.join(
        broadcast_if_small(index, 2 * octet_length(array_join("tokens", " "))), "token"
    )
    return candidates.filter(
        forall("tokens", lambda token: array_contains("own", token))
    ).drop("token", "own")


def _build_baskets(
    labelled: DataFrame, min_count: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return per-URL baskets (``verdict``, frequent tokens rarest first in ``own``) and ``token, urls`` counts."""
    postings = scratch.table(
        labelled.withColumn("token", explode(tokenize_url(col("url"))))
    )
    token_counts = postings.groupBy("token").agg(count("*").alias("urls"))
    token_counts = broadcast_if_small(
        scratch.table(token_counts.filter(col("urls") >= min_count)),
        octet_length("token"),
    )
    baskets = (
        postings.join(token_counts, "token")
        .groupBy("url", "verdict")
        .agg(_collect_tokens_rarest_first().alias("own"))
    )
    return scratch.table(baskets.drop("url")), token_counts


def _collect_tokens_rarest_first() -> Column:
    return sort_array(collect_list(struct("urls", "token"))).token


def _sum_url_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("urls", "blocked")]


def _majority_count() -> Column:
    """Return the number of URLs with the majority verdict."""
    return greatest("blocked", col("urls") - col("blocked"))


def _mine_short_basket_itemsets(
    baskets: DataFrame,
    token_counts: DataFrame,
    min_count: int,
    config: RuleMiningConfig,
) -> DataFrame:
    """Find itemsets (``tokens``, rarest first) that occur with one verdict in at least ``min_count`` short baskets."""
    items = array_append("own", concat(lit(LABEL_MARKER), "verdict"))
    baskets = baskets.filter(size("own") <= config.basket_tokens).select(
        items.alias("items")
    )
    if (n_baskets := baskets.count()) < min_count:
        return baskets.select(col("items").alias("tokens")).limit(0)

    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / n_baskets).fit(baskets).freqItemsets
    )
    tokens = array_sort(F.filter("items", lambda item: ~item.startswith(LABEL_MARKER)))
    with_verdict = itemsets.filter(
        (size(tokens) < size("items")) & size(tokens).between(1, config.max_tokens)
    )
    exploded = (
        with_verdict.select(tokens.alias("combination"))
        .distinct()
        .withColumn("token", explode("combination"))
    )
    return (
        exploded.join(token_counts, "token")
        .groupBy("combination")
        .agg(_collect_tokens_rarest_first().alias("tokens"))
        .select("tokens")
    )


def _mine_long_basket_itemsets(
    basket_counts: DataFrame, min_count: int, config: RuleMiningConfig, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield ``tokens, urls, blocked`` for the frequent itemsets found in any long basket, one itemset size at a time.

    Counts include short baskets, since an itemset may only be frequent across both kinds. A rule is not extended
    if no longer rule could improve on it and too few of its URLs remain to support the opposite verdict.
    """
    basket_counts = basket_counts.withColumn(
        "is_long", size("own") > config.basket_tokens
    )
    if basket_counts.filter("is_long").isEmpty():
        return
    confidence = _majority_count() / col("urls")
    cannot_improve = (confidence >= config.min_confidence) & (
        confidence + config.min_improvement > 1
    )
    is_terminal = cannot_improve & (col("urls") - _majority_count() < min_count)
    extend_exprs = {
        "tokens": array_append("tokens", col("token")),
        "own": F.slice("own", col("at") + 2, size("own")),
    }
    frontier = spread(basket_counts).withColumn("tokens", array().cast("array<string>"))
    for _ in range(config.max_tokens):
        candidates = (
            frontier.select("*", posexplode("own").alias("at", "token"))
            .withColumns(extend_exprs)
            .drop("at", "token")
        )
        itemsets = candidates.groupBy("tokens").agg(
            *_sum_url_counts(), F.max("is_long").alias("is_long")
        )
        itemsets = scratch.table(
            itemsets.filter(col("is_long") & (_majority_count() >= min_count)).drop(
                "is_long"
            )
        )
        yield itemsets
        prefixes = itemsets.filter(~is_terminal).select("tokens")
        row_bytes = 2 * octet_length(array_join("tokens", " "))
        frontier = candidates.join(
            broadcast_if_small(prefixes, row_bytes), "tokens", "left_semi"
        )


def _mine_frequent_itemsets(
    labelled: DataFrame, min_count: int, config: RuleMiningConfig, scratch: Scratch
) -> DataFrame:
    """Return ``tokens`` (rarest first), ``urls, blocked`` for itemsets that reach ``min_count`` for one verdict."""
    baskets, token_counts = _build_baskets(labelled, min_count, scratch)
    # URLs from the same site template have identical baskets, so aggregate them to explode each basket only once.
    count_exprs = count("*").alias("urls"), count_if(col("verdict") == "block").alias(
        "blocked"
    )
    basket_counts = scratch.table(baskets.groupBy("own").agg(*count_exprs))
    short_basket_itemsets = scratch.table(
        _mine_short_basket_itemsets(baskets, token_counts, min_count, config)
    )
    itemset_counts = (
        _join_matching_rules(basket_counts, short_basket_itemsets)
        .groupBy("tokens")
        .agg(*_sum_url_counts())
    )
    return reduce(
        DataFrame.union,
        _mine_long_basket_itemsets(basket_counts, min_count, config, scratch),
        itemset_counts,
    ).distinct()


def _prune_redundant_rules(rules: DataFrame, config: RuleMiningConfig) -> DataFrame:
    """Drop rules that gain less than ``min_improvement`` confidence over a more general rule with the same verdict."""

    def select_subset(bitmask: Column) -> Column:
        return F.filter("tokens", lambda _, i: getbit(bitmask, i) == 1)

    subsets = transform(
        expr("sequence(0, shiftleft(1, size(tokens)) - 2)"), select_subset
    )
    general_rules = rules.select(
        col("tokens").alias("subset"), "verdict", col("confidence").alias("rival")
    )
    redundant = rules.withColumn("subset", explode(subsets)).join(
        general_rules, ["subset", "verdict"]
    )
    redundant = redundant.filter(
        col("confidence") < col("rival") + config.min_improvement
    )
    return rules.join(
        redundant.select("tokens", "verdict"), ["tokens", "verdict"], "left_anti"
    )


def mine_rules(
    labelled: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine rules from ``url, verdict`` rows, returning ``tokens`` (rarest first), ``verdict, support, confidence``.

    Labels are deduplicated by URL and verdict, so a single frequently crawled page cannot produce a rule.
    """
    valid_labels = labelled.select("url", "verdict").filter(
        isnotnull("url") & col("verdict").isin(*VERDICTS)
    )
    with Scratch(labelled.sparkSession, "url-rules") as scratch:
        valid_labels = scratch.table(valid_labels.distinct())
        n_labels = valid_labels.count()
        min_count = max(1, config.min_count, math.ceil(config.min_support * n_labels))
        itemsets = _mine_frequent_itemsets(valid_labels, min_count, config, scratch)
        n_majority = _majority_count()
        rules = itemsets.filter(
            (n_majority >= min_count)
            & (n_majority / col("urls") >= config.min_confidence)
        ).select(
            "tokens",
            when(col("blocked") == n_majority, "block")
            .otherwise("allow")
            .alias("verdict"),
            (n_majority / max(n_labels, 1)).alias("support"),
            (n_majority / col("urls")).alias("confidence"),
        )
        return scratch.result(_prune_redundant_rules(scratch.table(rules), config))


def classify_pages(
    pages: DataFrame, sites: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host, path, rule, verdict, mined_rule, confidence`` to ``pages``, replacing columns with those names.

    ``sites`` has columns ``host, path, verdict``. An entry matches its host and all subdomains if its path is a prefix
    of the URL's path, and ``rule`` is the longest match. ``mined_rule`` is the best match in ``rules``, ranked by
    confidence, then support, then ``block`` over ``allow``. URLs that match neither get the ``default`` verdict.

    To mitigate skew, pages with a hot URL (such as null) are salted by ``page_id``, or by row content if it is absent.
    """
    require_choice("default", default, VERDICTS)
    with Scratch(pages.sparkSession, "url-verdicts") as scratch:
        urls = scratch.table(_distinct_urls(pages))
        url = col("url")
        rules = rules.select("tokens", "verdict", "support", "confidence")
        rule_matches = _join_matching_rules(
            urls.withColumn("own", explode(array(tokenize_url(url)))), rules
        )
        priority = struct(
            "confidence",
            "support",
            "verdict",
            array_join("tokens", " & ").alias("name"),
        )
        best_rules = rule_matches.groupBy("url").agg(F.max(priority).alias("mined"))
        join_key = fresh_name("url")
        verdicts = urls.join(_match_site_list(urls, sites), "url", "left").join(
            best_rules, "url", "left"
        )
        verdicts = scratch.result(
            verdicts.select(
                url.alias(join_key),
                extract_host(url).alias("host"),
                extract_path(url).alias("path"),
                "rule",
                coalesce("verdict", "mined.verdict", lit(default)).alias("verdict"),
                col("mined.name").alias("mined_rule"),
                "mined.confidence",
            )
        )
    keyed_pages = pages.drop(*verdicts.columns).select(
        sanitize_text("url").alias(join_key), struct("*").alias("page")
    )
    hot_keys = HotKeys(
        keyed_pages,
        [join_key],
        "page.page_id" if "page_id" in pages.columns else col("page").cast("string"),
    )
    return hot_keys.join(keyed_pages, verdicts, "left").select(
        "page.*", *verdicts.columns[1:]
    )
