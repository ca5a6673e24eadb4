"""MLlib's random forest, trained on examples pre-aggregated by binned features and label.

MLlib discretizes each feature into at most 32 bins, draws a bootstrap count per tree and example,
and then scans every example for every tree at every depth. Examples with the same bins and label
follow the same path through any tree, so this module sums their counts before training. MLlib still
does the binning, sampling and training, and all sums are integers, so a seed gives the same forest.

PySpark does not expose these steps individually, so they are called in the JVM.
"""

from py4j.java_gateway import JavaObject
from pyspark.ml import Model
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.models.layout import task_count
from postlens.sources.workspace import materialize

# Returning a task's result at each depth costs about as much as processing this many rows.
ROWS_PER_REPLY = 2500

# Sum bootstrap counts over at most this many tasks to avoid overflowing MLlib's 32-bit integers.
_TASKS_PER_SUM = 1000


def _jvm(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.spark.{name}")


def _encoder(spark: SparkSession, class_name: str, **fields: JavaObject) -> JavaObject:
    """Build an encoder for a JVM class whose constructor takes the given fields."""
    encoder_field = _jvm(spark, "sql.catalyst.encoders.AgnosticEncoders$EncoderField")
    product_encoder = _jvm(
        spark, "sql.catalyst.encoders.AgnosticEncoders$ProductEncoder"
    )
    metadata = _jvm(spark, "sql.types.Metadata").empty()
    none = spark._jvm.scala.Option.empty()
    jvm_fields = [
        encoder_field(name, encoder, False, metadata, none, none)
        for name, encoder in fields.items()
    ]
    class_tag = spark._jvm.scala.reflect.ClassTag.apply(
        _jvm(spark, class_name)._java_lang_class
    )
    return product_encoder(class_tag, spark._jvm.PythonUtils.toSeq(jvm_fields), none)


def _to_jvm_rdd(rows: DataFrame, encoder: JavaObject) -> JavaObject:
    return getattr(rows._jdf, "as")(encoder).rdd()


def _to_mllib_instances(examples: DataFrame) -> JavaObject:
    """Convert examples to an RDD of MLlib instances, preserving partitioning and row order."""
    spark = examples.sparkSession
    encoders = _jvm(spark, "sql.Encoders")
    double_enc = encoders.scalaDouble()
    vector_enc = encoders.udt(_jvm(spark, "ml.linalg.VectorUDT")())
    instance_enc = _encoder(
        spark,
        "ml.feature.Instance",
        label=double_enc,
        weight=double_enc,
        features=vector_enc,
    )
    instances_df = examples.selectExpr(
        "double(label) AS label", "1D AS weight", "features"
    )
    return _to_jvm_rdd(instances_df, instance_enc)


def _aggregate_bootstrap_counts(
    spark: SparkSession, drawn: JavaObject, num_trees: int
) -> JavaObject:
    """Sum each tree's bootstrap counts by `datum` (binned features and label)."""
    encoders = _jvm(spark, "sql.Encoders")
    array_encoder = _jvm(spark, "sql.catalyst.encoders.AgnosticEncoders$ArrayEncoder")
    double_enc = encoders.scalaDouble()
    int_array_enc = array_encoder(encoders.scalaInt(), False)
    tree_point_enc = _encoder(
        spark,
        "ml.tree.impl.TreePoint",
        label=double_enc,
        binnedFeatures=int_array_enc,
        weight=double_enc,
    )
    bagged_point_enc = _encoder(
        spark,
        "ml.tree.impl.BaggedPoint",
        datum=tree_point_enc,
        subsampleCounts=int_array_enc,
        sampleWeight=double_enc,
    )
    sums_sql = ", ".join(
        f"int(sum(subsampleCounts[{tree}]))" for tree in range(num_trees)
    )
    aggregated_df = (
        DataFrame(
            spark._jsparkSession.createDataset(drawn, bagged_point_enc).toDF(), spark
        )
        .groupBy(
            "datum", "sampleWeight", F.floor(F.spark_partition_id() / _TASKS_PER_SUM)
        )
        .agg(F.expr(f"array({sums_sql})").alias("subsampleCounts"))
    )
    materialized_df = materialize(
        aggregated_df.select("datum", "subsampleCounts", "sampleWeight"), "draws"
    )
    # Sort for CPU cache locality: adjacent rows then reach the same tree nodes.
    n_partitions = task_count(materialized_df.count(), ROWS_PER_REPLY)
    return _to_jvm_rdd(
        materialized_df.repartition(n_partitions).sortWithinPartitions("datum"),
        bagged_point_enc,
    )


class Forest(RandomForestRegressor):
    """Random forest regressor for unweighted examples with `features` and an integer `label`."""

    class _Model(RandomForestRegressionModel):
        @property
        def trees(self) -> list[Model]:
            """Wrap the trees lazily to avoid 70 JVM calls per tree after every fit."""
            return super().trees

    def _create_model(self, java_model: JavaObject) -> RandomForestRegressionModel:
        return self._Model(java_model)

    def _fit_java(self, dataset: DataFrame) -> JavaObject:
        self._transfer_params_to_java()
        spark = dataset.sparkSession
        estimator = self._java_obj
        fitted_trees = self._grow(dataset)
        empty_params = _jvm(spark, "ml.param.ParamMap")()
        tree_class = _jvm(spark, "ml.regression.DecisionTreeRegressionModel")
        trees = self._new_java_array(
            [estimator.copyValues(t, empty_params) for t in fitted_trees], tree_class
        )
        model_class = _jvm(spark, "ml.regression.RandomForestRegressionModel")
        model = model_class(self.uid, trees, trees[0].numFeatures())
        return estimator.copyValues(model.setParent(estimator), empty_params)

    def _grow(self, examples: DataFrame) -> JavaObject:
        spark = examples.sparkSession
        estimator = self._java_obj
        num_trees = self.getNumTrees()
        seed = self.getSeed()
        none = spark._jvm.scala.Option.empty()
        features_field = examples._jdf.schema().apply("features")
        strategy = estimator.getOldStrategy(
            _jvm(spark, "ml.util.MetadataUtils").getCategoricalFeatures(features_field),
            0,
            _jvm(spark, "mllib.tree.configuration.Algo").Regression(),
            estimator.getOldImpurity(),
        )
        settings = strategy, num_trees, self.getFeatureSubsetStrategy()
        instances = _to_mllib_instances(examples)
        metadata = _jvm(spark, "ml.tree.impl.DecisionTreeMetadata").buildMetadata(
            instances, *settings
        )
        forest_impl = getattr(_jvm(spark, "ml.tree.impl.RandomForest$"), "MODULE$")
        splits = forest_impl.findSplits(instances, metadata, seed)
        binned_rdd = _jvm(spark, "ml.tree.impl.TreePoint").convertToTreeRDD(
            instances, splits, metadata
        )
        bagged_point_class = _jvm(spark, "ml.tree.impl.BaggedPoint")
        unit_weight_fn = getattr(bagged_point_class, "convertToBaggedRDD$default$5")()
        bagged_rdd = bagged_point_class.convertToBaggedRDD(
            binned_rdd,
            self.getSubsamplingRate(),
            num_trees,
            self.getBootstrap(),
            unit_weight_fn,
            seed,
        )
        aggregated_rdd = _aggregate_bootstrap_counts(spark, bagged_rdd, num_trees)
        broadcast_splits = spark._jsc.broadcast(splits)
        try:
            return forest_impl.runBagged(
                aggregated_rdd,
                metadata,
                broadcast_splits,
                *settings,
                seed,
                none,
                True,
                none,
                0,
            )
        finally:
            broadcast_splits.destroy()
