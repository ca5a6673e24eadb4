"""Temperature-based source mixing: compute weights from token shares, then sample documents."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.draws import seeded_hash, uniform_hash
from postlens.llm.rows import deduplicate_by_id, pack_rows, unpack_rows
from postlens.operators.joins import lookup_join
from postlens.sources.workspace import materialize

# Each pass over the sources evaluates every midpoint reachable in this many bisection steps.
_BISECTIONS_PER_PASS = 4
_PASSES = 5

# Each source's ordered blocks are split into this many ranges, which are aggregated independently.
_RANGES = 1024


@dataclass(frozen=True)
class MixTarget:
    """Target settings for a mix. Source weights are token shares raised to a common exponent.

    The exponent decreases from 1 (natural shares) towards 0 (uniform weights) until the weights
    reach the target entropy or the smallest source would exceed `max_epochs`. The target is
    `entropy` in nats, if set. Otherwise `flattening` interpolates linearly between the natural
    entropy and the maximum entropy. `total_tokens` is the size of the mix and defaults to the
    input token count.
    """

    flattening: float = 0.8
    entropy: float | None = None
    max_epochs: float = 4.0
    total_tokens: int | None = None


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))


def compute_source_weights(
    sources: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add exponent, weight and budget (in tokens) to `sources` (source, source_tokens).

    Sources with no tokens are dropped. The table stays distributed, so it scales to one source
    per host.
    """
    tokens = F.col("source_tokens")
    sources = sources.filter(tokens > 0)
    n_sources, total, min_tokens, log_sum = sources.agg(
        F.count("*"), F.sum(tokens), F.min(tokens), F.sum(tokens * F.log(tokens))
    ).first()
    exponent, norm, budget = 1.0, 1.0, 0
    if n_sources:
        budget = total if target.total_tokens is None else target.total_tokens
        if budget > target.max_epochs * total:
            raise ValueError(
                f"{budget} tokens exceed {target.max_epochs} epochs of {total}."
            )
        natural_entropy = math.log(total) - log_sum / total
        entropy = natural_entropy + target.flattening * (
            math.log(n_sources) - natural_entropy
        )
        entropy = entropy if target.entropy is None else target.entropy

        def is_feasible(power: float, norm: float, weighted_log_sum: float) -> bool:
            epochs = budget * min_tokens ** (power - 1) / norm
            actual_entropy = math.log(norm) - power * weighted_log_sum / norm
            return epochs <= target.max_epochs and actual_entropy <= entropy + 1e-12

        exponent, norm = _find_min_exponent(sources, is_feasible)
    weight = F.pow(tokens, exponent) / norm
    return sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": F.round(weight * budget).cast("bigint"),
        }
    )


def _find_min_exponent(
    sources: DataFrame, is_feasible: Callable[..., bool]
) -> tuple[float, float]:
    """Bisect [0, 1] and return the lowest feasible exponent (1 if none) and its normalizing sum."""
    tokens = F.col("source_tokens")
    n_steps = 2**_BISECTIONS_PER_PASS
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        candidates = sorted(
            {low + (high - low) * step / n_steps for step in range(n_steps + 1)}
        )
        raw_weight = F.pow(tokens, "power")
        sums = sorted(
            sources.withColumn("power", F.explode(F.lit(candidates)))
            .groupBy("power")
            .agg(F.sum(raw_weight), F.sum(raw_weight * F.log(tokens)))
            .collect()
        )
        best_idx = next(
            (i for i, row in enumerate(sums) if is_feasible(*row)), len(sums) - 1
        )
        low, (high, norm, _) = candidates[max(best_idx - 1, 0)], sums[best_idx]
    return high, norm


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    n_tokens: Column | None = None,
    block_tokens: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Sample `docs` (doc_id, source, text) to meet `target`, returning one row per occurrence.

    Each source's documents are hashed into blocks of about `block_tokens` tokens. Every epoch
    reads the blocks in a new random order, stopping at the document boundary nearest to the
    source's budget. Occurrence counts within a source therefore differ by at most one.

    Adds n_tokens (the word count by default), the source's weight, the zero-based epoch, the block
    and its position in the mix from 0 to 1. Sorting by position interleaves the sources by weight.
    These overwrite columns of the same name; all others are preserved. The result depends only on
    the input rows and the seed. Null is treated as a regular source. Documents with no tokens are
    sampled with their block, but a source with no tokens produces no rows. Rows with a null doc_id
    are dropped and the rest are deduplicated by doc_id.
    """
    n_tokens = word_count() if n_tokens is None else F.greatest(n_tokens, F.lit(0))
    n_tokens = n_tokens.cast("bigint").alias("n_tokens")
    packed = pack_rows(deduplicate_by_id(docs), "doc_id", "source", n_tokens)
    token_counts = materialize(packed.drop("row"), "token_counts")
    sources = token_counts.groupBy("source").agg(
        F.sum("n_tokens").alias("source_tokens")
    )
    plan = compute_source_weights(materialize(sources, "sources"), target).withColumns(
        {
            "n_blocks": F.ceil(F.col("source_tokens") / block_tokens),
            "full_epochs": F.expr("budget div source_tokens"),
            "rest": F.col("budget") % F.col("source_tokens"),
        }
    )
    block = F.pmod(seeded_hash("doc_id", seed, "mix block"), F.col("n_blocks"))

    def order_key(epoch_col: str) -> Column:
        return uniform_hash(F.struct("source", epoch_col, block), seed, "mix order")

    doc_sort_key = F.struct(order_key("full_epochs").alias("turn"), "doc_id")
    last_epoch = lookup_join(token_counts, plan, "source").select(
        "source", "n_tokens", "rest", doc_sort_key.alias("place")
    )
    cutoffs = materialize(_find_budget_cutoffs(last_epoch), "mix_stops")
    docs_with_plan = lookup_join(
        packed, lookup_join(plan, cutoffs, "source", "left"), "source"
    )

    n_epochs = F.col("full_epochs") + F.when(
        doc_sort_key <= F.col("stop"), 1
    ).otherwise(0)
    mix = docs_with_plan.filter(n_epochs > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0).cast("bigint"), n_epochs - 1))
    )
    end = F.col("full_epochs") + F.coalesce("stop.turn", F.lit(0.0))
    mix = mix.withColumns(
        {"block": block, "position": (F.col("epoch") + order_key("epoch")) / end}
    )
    return unpack_rows(mix, "n_tokens", "weight", "epoch", "block", "position")


def _find_budget_cutoffs(docs: DataFrame) -> DataFrame:
    """Return each source's `stop`: the sort key of the last document its `rest` budget covers.

    The search narrows from a range of blocks to a block to a document. Aggregating before each
    window limits a window partition to a source's ranges, one range's blocks or a single block.
    """
    tokens = F.col("n_tokens")
    order_key = F.col("place.turn")
    prior_tokens = (
        F.sum(tokens).over(Window.partitionBy("source").orderBy("part")) - tokens
    )
    within_budget = []
    for bucket in (F.floor(order_key * _RANGES), order_key):
        buckets = docs.groupBy("source", "rest", bucket.alias("part")).agg(
            F.sum(tokens).alias("n_tokens"), F.max("place").alias("place")
        )
        buckets = materialize(
            buckets.withColumn("rest", F.col("rest") - prior_tokens), "mix_parts"
        )
        within_budget.append(
            buckets.filter(F.col("rest") >= F.greatest(tokens, F.lit(1)))
        )
        boundary = buckets.filter((F.col("rest") > 0) & (F.col("rest") < tokens))
        docs = lookup_join(
            docs.drop("rest"), boundary.select("source", "part", "rest"), "source"
        )
        docs = docs.filter(bucket == F.col("part")).drop("part")
    docs = docs.withColumn("part", F.col("place")).withColumn(
        "rest", F.col("rest") - prior_tokens
    )
    within_budget.append(docs.filter(2 * F.col("rest") > tokens))
    sort_keys = reduce(
        DataFrame.union, (df.select("source", "place") for df in within_budget)
    )
    return sort_keys.groupBy("source").agg(F.max("place").alias("stop"))
