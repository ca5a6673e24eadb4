"""Propagate trust forward and distrust backward through the host link graph."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.joins import lookup_join
from postlens.sources.workspace import materialize, make_unique_path

LINKS_PER_CHUNK = 100_000

_CHUNK_KEYS = ["host", "piece"]


@dataclass(frozen=True)
class TransitionTable:
    """Random walk transitions, bucketed so that each iteration shuffles rank mass but not links.

    Each host's outgoing links are salted into `n_pieces` chunks to spread them across buckets.
    `hubs` lists the hosts with more than one chunk. A *frontier* holds the mass being propagated
    in one iteration and has the columns host, n_pieces and mass.
    """

    table: DataFrame
    hubs: DataFrame
    n_buckets: int

    def start(self, seeds: DataFrame) -> DataFrame:
        """Build the initial frontier from `seeds` (host, mass)."""
        seeds = seeds.groupBy("host").agg(F.sum("mass").alias("mass"))
        return lookup_join(seeds, self.hubs, "host", "left").fillna(1, ["n_pieces"])

    def advance(self, frontier: DataFrame) -> DataFrame:
        """Propagate mass by one hop and return the next frontier."""
        salted = frontier.withColumn(
            "piece", F.explode(F.sequence(F.lit(0), F.col("n_pieces") - 1))
        )
        return (
            salted.repartition(self.n_buckets, *_CHUNK_KEYS)
            .join(self.table.hint("merge"), _CHUNK_KEYS)
            .groupBy(
                F.col("target").alias("host"), F.col("target_pieces").alias("n_pieces")
            )
            .agg(F.sum(F.col("mass") * F.col("share")).alias("mass"))
        )


@contextmanager
def stored_steps(
    links: DataFrame, damping: float, links_per_piece: int = LINKS_PER_CHUNK
) -> Iterator[TransitionTable]:
    """Save `links` (source, target, weight) as a transition table, unregistering it on exit."""
    spark = links.sparkSession
    links = links.select(F.col("source").alias("host"), "target", "weight").dropna()
    links = links.filter(F.col("weight") > 0)
    totals = links.groupBy("host").agg(
        F.sum("weight").alias("total"),
        F.ceil(F.count("*") / links_per_piece).alias("n_pieces"),
    )
    totals = materialize(totals, "link_totals")
    hubs = totals.filter(F.col("n_pieces") > 1).drop("total")
    links = lookup_join(links, hubs.toDF("target", "target_pieces"), "target", "left")
    transitions = lookup_join(links, totals, "host").select(
        "host",
        F.pmod(F.xxhash64("target"), F.col("n_pieces")).alias("piece"),
        "target",
        F.coalesce("target_pieces", F.lit(1)).alias("target_pieces"),
        (damping * F.col("weight") / F.col("total")).alias("share"),
    )
    table_name = f"link_steps_{uuid.uuid4().hex}"
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        transitions.repartition(n_buckets, *_CHUNK_KEYS)
        .write.bucketBy(n_buckets, _CHUNK_KEYS)
        .sortBy(_CHUNK_KEYS)
    )
    writer.saveAsTable(
        table_name, format="parquet", path=make_unique_path(spark, "link_steps")
    )
    try:
        yield TransitionTable(spark.table(table_name), hubs, n_buckets)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def personalised_pagerank(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    links_per_piece: int = LINKS_PER_CHUNK,
) -> DataFrame:
    """Return (host, rank) for the `seeds` (host, mass) and all hosts reachable through `links`.

    `links` has the columns source, target and weight. Each host adds incoming mass to its rank and
    propagates `damping` times that mass, split by link weight; dangling hosts propagate nothing.
    Ranks are therefore in units of seed mass regardless of graph size; divide by their sum to get
    the usual probabilities. Iteration stops once the frontier's mass is at most `tolerance` times
    the seed mass.

    Each iteration is materialized. To handle skew, large sets of outgoing links are split into
    chunks and incoming mass is pre-aggregated before the shuffle. Rows with nulls or non-positive
    weight or mass are ignored.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("Damping must lie in [0, 1), and the tolerance above 0.")
    seeds = (
        seeds.select("host", F.col("mass").cast("double"))
        .dropna()
        .filter(F.col("mass") > 0)
    )
    with stored_steps(links, damping, links_per_piece) as transitions:
        frontiers = [materialize(transitions.start(seeds), "wave")]
        frontier_mass = seed_mass = _total_mass(frontiers[0])
        while frontier_mass > tolerance * seed_mass:
            frontiers.append(materialize(transitions.advance(frontiers[-1]), "wave"))
            frontier_mass = _total_mass(frontiers[-1])
    return (
        reduce(DataFrame.unionByName, frontiers)
        .groupBy("host")
        .agg(F.sum("mass").alias("rank"))
    )


def _total_mass(frontier: DataFrame) -> float:
    return frontier.agg(F.sum("mass")).first()[0] or 0.0


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Propagate `seeds` (host, trust, distrust) and return scores with the same columns.

    Trust propagates along outgoing links from trusted hosts. Distrust propagates backward to hosts
    that link to a blocked host, because hosts cannot control their incoming links.
    """
    links = materialize(links.select("source", "target", "weight"), "host_links")
    edges_by_score = {
        "trust": links,
        "distrust": links.toDF("target", "source", "weight"),
    }
    ranks = [
        personalised_pagerank(
            edges, seeds.select("host", F.col(name).alias("mass")), damping, tolerance
        ).withColumnRenamed("rank", name)
        for name, edges in edges_by_score.items()
    ]
    ranks_by_host = (
        ranks[0].unionByName(ranks[1], allowMissingColumns=True).groupBy("host")
    )
    sum_exprs = (
        F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in edges_by_score
    )
    return materialize(ranks_by_host.agg(*sum_exprs), "host_reputation")
