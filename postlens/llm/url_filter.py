"""Allow or block URLs by the longest matching rule, falling back to host reputation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.link_graph import compute_host_reputation
from postlens.llm.rows import pack_rows, unpack_rows
from postlens.llm.urls import url_host, url_path
from postlens.operators.joins import lookup_join
from postlens.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, pornography, drug and spam sites.
SUSPECT_WORDS = (
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a small DataFrame of (verdict, host, path) rules. Read long lists from storage."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict string, host string, path string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add host, path, rule and verdict for each `url`; the last two are null if no rule matches.

    A rule (verdict, host, path) matches URLs on its host or any subdomain whose path starts with
    the rule's path. The longest rule wins, and ties resolve to block. A null path is treated as
    empty. Rules with a missing host or an unknown verdict are ignored.

    `rules` can be arbitrarily large and skewed towards one domain. URLs are deduplicated by host
    and path prefix, truncated to the longest rule path, so each distinct prefix is resolved once.
    """
    domain = url_host(F.concat(F.lit("://"), "host"))
    path = F.coalesce("path", F.lit(""))
    rules = (
        rules.filter(F.col("verdict").isin(ALLOW, BLOCK) & (domain != ""))
        .groupBy(domain.alias("domain"), path.alias("prefix"))
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))
    )
    rules = materialize(rules, "url_rules")
    max_labels, max_prefix_length = rules.agg(
        F.max(F.size(F.split("domain", r"\."))), F.max(F.length("prefix"))
    ).first()

    parsed = pack_rows(
        urls, url_host("url").alias("host"), url_path("url").alias("path")
    )
    path_prefix = F.substring("path", 1, max_prefix_length or 0)
    url_prefixes = parsed.select("host", path_prefix.alias("stem")).distinct()
    best_rules = materialize(
        _find_best_rules(url_prefixes, rules, max_labels or 1), "section_rules"
    )
    matched = lookup_join(
        parsed.withColumn("key", _rule_join_key("host", path_prefix)),
        best_rules,
        "key",
        "left",
    )
    return unpack_rows(matched, "host", "path", "rule", "verdict")


def _find_best_rules(
    url_prefixes: DataFrame, rules: DataFrame, max_labels: int
) -> DataFrame:
    """Return (key, rule, verdict) for each row of `url_prefixes` (host, stem) that matches a rule.

    Only the distinct rule prefix lengths are collected per domain. Each URL prefix is truncated to
    every length used by its host or a parent domain, and the results are equi-joined to the rules.
    """
    lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    depths = F.sequence(F.lit(1), F.lit(max_labels))
    domains = F.array_distinct(
        F.transform(depths, lambda n: _domain_suffix(F.col("host"), n))
    )
    url_prefixes = url_prefixes.withColumn("domain", F.explode(domains))
    candidates = (
        lookup_join(url_prefixes, materialize(lengths, "rule_lengths"), "domain")
        .withColumn(
            "length", F.explode(F.filter("lengths", lambda n: n <= F.length("stem")))
        )
        .select(
            "host",
            "stem",
            _rule_join_key("domain", F.left("stem", "length")).alias("key"),
        )
    )
    name = F.concat("domain", "prefix")
    verdict = F.when(F.col("blocks"), BLOCK).otherwise(ALLOW)
    rule = F.struct(F.length(name), verdict.alias("verdict"), name.alias("rule"))
    return (
        lookup_join(
            candidates,
            rules.withColumn("key", _rule_join_key("domain", "prefix")),
            "key",
        )
        .groupBy(_rule_join_key("host", "stem").alias("key"))
        .agg(F.max(rule).alias("best"))
        .select("key", "best.rule", "best.verdict")
    )


def _rule_join_key(host: Column | str, path: Column | str) -> Column:
    """Concatenate host and path with a delimiter that cannot occur in a host."""
    return F.concat(host, F.lit("?"), path)


def _domain_suffix(host: Column, n_labels: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -n_labels)


def compute_host_seeds(
    matched: DataFrame, suspect_words: Sequence[str] = SUSPECT_WORDS
) -> DataFrame:
    """Compute (host, trust, distrust) seed scores from the output of `match_rules`.

    Trust is the fraction of a host's URLs that rules allow, and distrust the fraction they block.
    A host with a suspect word in its name gets trust 0 and distrust 1.
    """
    words = F.lit(list(suspect_words)).cast("array<string>")
    is_suspect = F.arrays_overlap(F.split("host", "[^a-z]+"), words)
    allow_rate, block_rate = (
        F.count_if(F.col("verdict") == v) / F.count("*") for v in (ALLOW, BLOCK)
    )
    return matched.groupBy("host").agg(
        F.when(is_suspect, 0.0).otherwise(allow_rate).alias("trust"),
        F.when(is_suspect, 1.0).otherwise(block_rate).alias("distrust"),
    )


def classify_urls(
    urls: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    seeds: DataFrame | None = None,
    threshold: float = 0.5,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add host, path, rule, verdict, trust and distrust to rows with a `url`.

    A matching rule takes precedence (see `match_rules`). Any other URL is blocked if its host's
    distrust exceeds its trust by more than `threshold`, on a scale where a full-weight seed is 1.
    Both scores are propagated over `links` (see `extract_host_links`) from `seeds`, which defaults
    to the output of `compute_host_seeds`.

    Every row is classified, and duplicates get the same verdict. A null URL or one without `://`
    has an empty host and path, matches no rule and is allowed. With no links, reputation depends
    only on the seeds. Other columns are preserved unless their names collide with an output column.
    """
    matched = match_rules(pack_rows(urls, "url"), rules)
    seeds = (
        materialize(compute_host_seeds(matched), "seeds") if seeds is None else seeds
    )
    reputation = compute_host_reputation(links, seeds, damping, tolerance)
    scored = lookup_join(matched, reputation, "host", "left").fillna(
        0.0, ["trust", "distrust"]
    )
    host_verdict = F.when(
        F.col("distrust") - F.col("trust") > threshold, BLOCK
    ).otherwise(ALLOW)
    classified = scored.withColumn("verdict", F.coalesce("verdict", host_verdict))
    return unpack_rows(
        classified, "host", "path", "rule", "verdict", "trust", "distrust"
    )
