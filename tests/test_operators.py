"""Tests for the generic operators: ranking, joins, ROC, category encoding and group measures."""

import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from postlens.functions.dates import Period
from postlens.operators import audience, distributions, features, roc
from postlens.operators.categories import CodeTable
from postlens.operators.joins import lookup_join
from postlens.operators.ranking import number_rows, get_top_n_per_group, get_top_n
from postlens.sources.files import read_accounts
from postlens.sources.workspace import create_local_dataframe
from tests import brute_force
from tests.compare import assert_same_rows


@pytest.fixture
def uncoalesced(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def skewed(spark):
    """Return 6000 rows, with key 0 and the null key each accounting for about a third."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 END")
    return spark.range(0, 6000, numPartitions=8).withColumn("key", key)


def ordered_ids(rows):
    return [row.id for row in sorted(rows, key=lambda row: (-(row.key or 0), row.id))]


@pytest.mark.usefixtures("uncoalesced")
class TestRanking:
    def order(self):
        return [F.expr("-coalesce(key, 0)"), "id"]

    def test_row_numbers_are_consecutive_across_partitions(self, skewed):
        numbered = number_rows(skewed, self.order()).select("position", "id")
        assert len(numbered.inputFiles()) > 1
        assert_same_rows(numbered, enumerate(ordered_ids(skewed.collect()), start=1))

    @pytest.mark.parametrize("limit", [3, 5000])
    def test_top_n(self, skewed, limit):
        top = get_top_n(skewed, self.order(), limit).select("position", "id")
        assert_same_rows(top, enumerate(ordered_ids(skewed.collect())[:limit], start=1))

    @pytest.mark.parametrize("limit", [3, 1500])
    def test_top_n_per_group(self, skewed, limit):
        rows = skewed.collect()
        expected = [
            (row_id, key, position)
            for key in {row.key for row in rows}
            for position, row_id in enumerate(
                [r.id for r in rows if r.key == key][:limit], 1
            )
        ]
        assert_same_rows(get_top_n_per_group(skewed, ["key"], ["id"], limit), expected)


@pytest.mark.usefixtures("uncoalesced")
class TestLookupJoin:
    @pytest.fixture
    def lookup(self, spark):
        rows = [(key, f"name {key}") for key in [None, *range(0, 70, 2)]]
        return create_local_dataframe(spark, rows, "key bigint, name string")

    @pytest.mark.parametrize("max_bytes", [10**6, 0], ids=["broadcast", "salted"])
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_matches_dict_lookup(self, skewed, lookup, how, max_bytes):
        names = dict(lookup.collect())
        rows = skewed.collect()
        expected = {
            "inner": [(*row, names[row.key]) for row in rows if row.key in names],
            "left": [(*row, names.get(row.key)) for row in rows],
            "left_semi": [row for row in rows if row.key in names],
            "left_anti": [row for row in rows if row.key not in names],
        }
        assert_same_rows(
            lookup_join(skewed, lookup, "key", how, max_bytes, 250), expected[how]
        )

    def test_salting_distributes_identical_hot_key_rows_across_partitions(
        self, skewed, lookup
    ):
        joined = lookup_join(skewed.select("key"), lookup, "key", "inner", 0, 250)
        key_partitions = joined.select("key", F.spark_partition_id()).collect()
        assert (
            len({partition_id for key, partition_id in key_partitions if key == 0}) > 1
        )


class TestRoc:
    @pytest.fixture
    def rows(self):
        """Return rows with tied, negative and very large scores, and near-ties within one bucket."""
        rng = random.Random(3)
        scores = [
            0.0,
            -0.0,
            0.5,
            0.5000001,
            0.5000002,
            -3.0,
            1e15,
            *(n / 37 for n in range(37)),
        ]
        return [
            (rng.choice("ab"), rng.choice(scores), rng.randint(0, 1), rng.randint(1, 4))
            for _ in range(400)
        ]

    def frame(self, spark, rows):
        return create_local_dataframe(
            spark, rows, "group string, score double, label int, weight bigint"
        )

    def test_weighted_auc_matches_pairwise_comparison(self, spark, rows):
        rows.append(("one class", 1.0, 1, 2))
        expected = []
        for group in ("a", "b", "one class"):
            pairs = [row[1:3] for row in rows if row[0] == group for _ in range(row[3])]
            scores, labels = zip(*pairs, strict=True)
            auc = brute_force.auc(scores, labels)
            expected.append((group, labels.count(1), labels.count(0), auc))
        assert_same_rows(
            roc.compute_roc_auc(self.frame(spark, rows), ["group"], "weight"), expected
        )

    def test_auc_does_not_overflow_on_billions_of_examples(self, spark):
        scored = self.frame(spark, [("a", 1.0, 1, 10**10), ("a", 0.0, 0, 10**10)])
        assert roc.compute_roc_auc(scored, weight="weight").first().auc == 1.0

    def test_curve_matches_threshold_sweep(self, spark, rows):
        labels = [row[2] for row in rows]
        expected = []
        for threshold in {row[1] for row in rows}:
            selected_labels = [
                label for _, score, label, _ in rows if score >= threshold
            ]
            rates = [
                selected_labels.count(label) / labels.count(label) for label in (1, 0)
            ]
            expected.append(
                (threshold, selected_labels.count(1), selected_labels.count(0), *rates)
            )
        assert_same_rows(roc.compute_roc_curve(self.frame(spark, rows)), expected)


def test_code_table_maps_unseen_and_null_values_to_fallback_index(spark):
    def create_interests_df(values):
        return create_local_dataframe(
            spark, [(value,) for value in values], "interest string"
        )

    codes = CodeTable.fit(create_interests_df(["b", "b", "c", ""]), "interest")
    expected = [("b", 0), ("", 1), ("c", 2), ("unseen", 3), (None, 3)]
    assert_same_rows(
        codes.apply(create_interests_df(value for value, _ in expected)), expected
    )


class TestDistributions:
    @pytest.fixture
    def mentions(self, spark):
        rows = [("varied", n) for n in (3, 3, 5, 8)] + [(None, 7)] * 3
        return create_local_dataframe(spark, rows, "interest string, n_posts bigint")

    def test_entropy_matches_known_values(self, mentions):
        entropies = dict(distributions.entropy(mentions).collect())
        assert entropies == {"varied": pytest.approx(1.5 * math.log(2)), None: 0.0}

    def test_supports_custom_measure_and_schema(self, mentions):
        def summarize(bins):
            return {"members": bins["frequency"].sum(), "lowest": bins["n_posts"][0]}

        result = distributions.with_group_measure(
            mentions, summarize, "members int, lowest bigint"
        )
        expected = [("varied", n, 4, 3) for n in (3, 3, 5, 8)] + [(None, 7, 3, 7)] * 3
        assert_same_rows(result, expected)


def test_post_counts_can_include_influencers_without_posts(spark, odd):
    counts_df = audience.with_post_counts(
        *read_accounts(spark, odd.dir), keep_silent=True
    )
    n_posts = dict(counts_df.select("influencer_id", "n_posts").collect())
    assert len(n_posts) == len(odd.rows("influencers"))
    assert (n_posts[12], n_posts[5], n_posts[11]) == (0, 1, 3)


def test_features_ignore_posts_after_cutoff(spark, odd):
    cutoff = date(2018, 7, 19)
    result = features.feature_table(
        *read_accounts(spark, odd.dir), cutoff, keep_silent=True
    )
    expected = [
        (key, *example) for key, example in brute_force.everyone(odd, cutoff).items()
    ]
    assert_same_rows(
        result.select("influencer_id", *brute_force.Example._fields), expected
    )


def test_longer_horizon_changes_label_but_not_features(spark, odd):
    cutoff = date(2018, 7, 19)
    accounts = read_accounts(spark, odd.dir)
    daily_examples = [
        brute_force.everyone(odd, date(2018, 7, day)) for day in (19, 20, 21)
    ]
    labels = {
        key: max(day[key].label for day in daily_examples) for key in daily_examples[0]
    }
    labelled = features.with_label(*accounts, cutoff, horizon_days=3)
    assert_same_rows(labelled.select("influencer_id", "label"), labels.items())

    result = features.feature_table(*accounts, cutoff, keep_silent=True, horizon_days=3)
    expected = [
        (key, *row._replace(label=labels[key]))
        for key, row in daily_examples[0].items()
    ]
    assert_same_rows(
        result.select("influencer_id", *brute_force.Example._fields), expected
    )


def test_period_lists_months_across_year_boundary():
    months = Period(date(2019, 12, 31), date(2020, 2, 1)).months()
    assert months == [
        Period.month(2019, 12),
        Period.month(2020, 1),
        Period.month(2020, 2),
    ]
    assert months[-1].last == date(2020, 2, 29)
