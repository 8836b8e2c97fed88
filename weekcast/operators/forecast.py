"""Demand regression of weekly quantity on week, promotion share and holiday.

One global model covers all regions and products; rows are split into training and test sets by
a period cutoff. Models are MLlib pipelines (vector assembly then a regressor), which train with
distributed aggregation of split statistics or normal equations, so training data never has to
fit on one machine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators.cleaning import flag_code
from weekcast.operators.filters import period_range

FEATURES = ("week", "pro_percent", "holidaycode")
LABEL = "qty"
SEED = 42
TREE_DEPTH = 5
TREE_BINS = 32
FOREST_TREES = 20


def model_input(promo: DataFrame, start: str, end: str) -> DataFrame:
    """Promotion rows in ``[start, end]`` with numeric features and no missing value.

    ``week`` becomes a number, ``holidaycode`` is 1 for an exact ``'Y'`` holiday flag, and rows
    with a null quantity, week or promotion share are left out.
    """
    rows = period_range(promo, start, end).withColumns({
        "week": F.col("week").try_cast("double"),
        "qty": F.col("qty").cast("double"),
        "pro_percent": F.col("pro_percent").cast("double"),
        "holidaycode": flag_code(F.col("holiday")).cast("double"),
    })
    return rows.where(F.col("qty").isNotNull() & F.col("week").isNotNull()
                      & F.col("pro_percent").isNotNull())


def split_by_period(df: DataFrame, cutoff: str,
                    period: str = "yearweek") -> tuple[DataFrame, DataFrame]:
    """Training rows (``period <= cutoff``) and test rows (``period > cutoff``), as text."""
    return df.where(F.col(period) <= cutoff), df.where(F.col(period) > cutoff)


def label_split(df: DataFrame, cutoff: str, period: str = "yearweek") -> DataFrame:
    """Adds ``split``: ``'train'`` up to the cutoff, ``'test'`` after it."""
    return df.withColumn("split", F.when(F.col(period) <= cutoff, "train").otherwise("test"))


def assembler(features: Sequence[str] = FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Adds the feature vector, also returned as an array of doubles for storage."""
    return assembler(features).transform(df)


def vector_as_array(df: DataFrame, column: str = "features") -> DataFrame:
    return df.withColumn(column, vector_to_array(F.col(column)))


def tree_regressor() -> DecisionTreeRegressor:
    """Regression tree: depth 5, 32 candidate thresholds per feature, variance criterion."""
    return DecisionTreeRegressor(featuresCol="features", labelCol=LABEL, maxDepth=TREE_DEPTH,
                                 maxBins=TREE_BINS, impurity="variance", seed=SEED)


def linear_regressor() -> LinearRegression:
    """Ordinary least squares with an intercept and no regularisation (normal equations)."""
    return LinearRegression(featuresCol="features", labelCol=LABEL, fitIntercept=True,
                            regParam=0.0, elasticNetParam=0.0, solver="normal")


def forest_regressor() -> RandomForestRegressor:
    """Random forest of 20 trees of depth 5 with 32 thresholds, variance criterion, fixed seed."""
    return RandomForestRegressor(featuresCol="features", labelCol=LABEL,
                                 numTrees=FOREST_TREES, maxDepth=TREE_DEPTH, maxBins=TREE_BINS,
                                 impurity="variance", seed=SEED)


REGRESSORS = {
    "decision_tree": tree_regressor,
    "linear_regression": linear_regressor,
    "random_forest": forest_regressor,
}


def fit_and_score(train: DataFrame, test: DataFrame, model: str,
                  features: Sequence[str] = FEATURES) -> tuple[PipelineModel, DataFrame]:
    """Fits ``model`` (a key of :data:`REGRESSORS`) on ``train``; adds ``prediction`` to ``test``."""
    pipeline = Pipeline(stages=[assembler(features), REGRESSORS[model]()])
    fitted = pipeline.fit(train)
    return fitted, fitted.transform(test).drop("features")


def regression_metrics(scored: DataFrame, label: str = LABEL,
                       prediction: str = "prediction") -> DataFrame:
    """``n_test``, ``rmse`` and ``mae`` in one aggregate over the scored rows."""
    err = F.col(label) - F.col(prediction)
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )


def tree_nodes(spark: SparkSession, model: PipelineModel, path: str,
               features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per node of a fitted tree: its split (feature and threshold) or leaf value.

    The model is saved to ``path`` and its node table read back as a DataFrame, so no node list
    passes through the driver.
    """
    tree = model.stages[-1]
    tree.write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/data")
    names = F.array(*[F.lit(f) for f in features])
    is_leaf = F.col("leftChild") < 0
    feature = F.element_at(names, F.col("split.featureIndex") + 1)
    threshold = F.col("split.leftCategoriesOrThreshold")[0]
    table = nodes.select(
        F.col("id").alias("node_id"),
        is_leaf.alias("is_leaf"),
        F.when(~is_leaf, feature).alias("feature"),
        F.when(~is_leaf, threshold).alias("threshold"),
        F.when(~is_leaf, F.concat(feature, F.lit(" <= "), threshold.cast("string")))
         .alias("rule"),
        F.when(~is_leaf, F.col("leftChild")).alias("left_child"),
        F.when(~is_leaf, F.col("rightChild")).alias("right_child"),
        F.col("prediction"),
        F.col("impurity"),
        F.col("rawCount").alias("n_train"),
    )
    return _with_depth(table, tree.getOrDefault("maxDepth"))


def _with_depth(table: DataFrame, max_depth: int) -> DataFrame:
    """Adds each node's depth (the root is 0) by following child links level by level.

    A tree of depth ``d`` has at most ``2^(d+1) - 1`` nodes, so the ``d`` joins stay tiny.
    """
    links = table.select(F.explode(F.array("left_child", "right_child")).alias("child"),
                         F.col("node_id").alias("parent")).where(F.col("child").isNotNull())
    level = (table.select("node_id").alias("t")
             .join(links.alias("l"), F.col("t.node_id") == F.col("l.child"), "left_anti")
             .select(F.col("node_id"), F.lit(0).alias("depth")))
    depths = level
    for d in range(1, max_depth + 1):
        level = (level.alias("v")
                 .join(links.alias("l"), F.col("v.node_id") == F.col("l.parent"))
                 .select(F.col("l.child").alias("node_id"), F.lit(d).alias("depth")))
        depths = depths.unionByName(level)
    return table.join(depths, "node_id").orderBy("node_id")
