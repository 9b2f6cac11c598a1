"""The four gas models: fitting, saving, loading and scoring.

Fitted models are fleet-wide. Training rows are persisted while a model fits
and released after. Scoring is a single map
over the rows: the linear and seasonal models become column expressions from
their coefficients, the tree ensembles are MLlib transforms.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark import RDD, SparkContext
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firedamp.functions.units import ppm_to_percent
from firedamp.operators import features, quality, seasonal, trees
from firedamp.operators.store import ModelStore, StoredModel
from firedamp.schema import LABEL, MODEL_ORDER, PREDICTORS
from firedamp.session import checkpoint_lineage

# Ensemble settings: 100 trees of depth 10 with 2 rows per leaf, all predictors tried at
# every split; 200 boosting rounds of depth 5 at learning rate 0.01 with 3 rows per leaf
# and 80% of rows drawn per round. Seeds are 42.
FOREST = {"trees": 100, "max_depth": 10, "min_leaf": 2, "seed": 42}
BOOSTED = {"rounds": 200, "max_depth": 5, "min_leaf": 3, "learning_rate": 0.01, "subsample": 0.8, "seed": 42}
SPLIT_SEED = 42
TEST_SHARE = 0.2

LOADERS = {"linear": LinearRegressionModel, "forest": RandomForestRegressionModel, "boosted": GBTRegressionModel,
           "seasonal": None}


def assemble(df: DataFrame, out: str = "_features") -> DataFrame:
    """Predictor vector; a null predictor becomes NaN and its prediction is nulled later."""
    return VectorAssembler(inputCols=PREDICTORS, outputCol=out, handleInvalid="keep").transform(df)


def _complete(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def split_rows(df: DataFrame, require: list[str]) -> DataFrame:
    """Tag rows as train, test or dropped (a required column is null)."""
    test = features.is_test(F.col("reading_id"), SPLIT_SEED, TEST_SHARE)
    return df.withColumn(
        "split", F.when(~_complete(require), F.lit("dropped")).when(test, F.lit("test")).otherwise(F.lit("train"))
    )


def _counts(tagged: DataFrame) -> dict[str, int]:
    row = tagged.agg(*[F.count_if(F.col("split") == s).alias(s) for s in ("train", "test", "dropped")]).first()
    return {f"{k}_rows": int(row[k]) for k in ("train", "test", "dropped")}


def test_rows(readings: DataFrame) -> DataFrame:
    """The shared test split every model is scored on: complete, uncleaned readings."""
    tagged = split_rows(readings, PREDICTORS + [LABEL])
    return tagged.where(F.col("split") == "test").drop("split")


def envelope(df: DataFrame) -> dict[str, float | None]:
    row = df.agg(F.min("temperature").alias("temperature_min"), F.max("temperature").alias("temperature_max"),
                 F.max("calibration_hours").alias("calibration_max")).first()
    return row.asDict()


def _test_metrics(scored_test: DataFrame) -> dict[str, float | None]:
    """MSE, RMSE, MAE and R² in gas percent over the test rows with a ``_pred``.

    Rows without one are left out by each sum: a filter would score every row a second time.
    """
    a = F.when(F.col("_pred").isNotNull(), ppm_to_percent(F.col(LABEL)))
    p = ppm_to_percent(F.col("_pred"))
    row = scored_test.agg(
        F.avg((a - p) ** 2).alias("mse"), F.avg(F.abs(a - p)).alias("mae"),
        F.sum((a - p) ** 2).alias("sse"), F.var_pop(a).alias("vp"), F.count("_pred").alias("n"),
    ).first()
    if not row["n"]:
        return {"test_rows": 0, "mse": None, "rmse": None, "mae": None, "r2": None}
    sst = (row["vp"] or 0.0) * row["n"]
    return {"test_rows": row["n"], "mse": row["mse"], "rmse": math.sqrt(row["mse"]), "mae": row["mae"],
            "r2": (1.0 - row["sse"] / sst) if sst > 0 else None}


# ---------------------------------------------------------------- fitting


def fit_linear(readings: DataFrame) -> tuple[dict[str, Any], Any]:
    """Least squares of gas on standardised predictors over cleaned training rows."""
    cleaned = features.clean_for_training(readings.select("reading_id", *PREDICTORS, LABEL))[1]
    # cleaning runs several exact-quantile passes; materialise it once in the shared folder
    cleaned = checkpoint_lineage(cleaned)
    try:
        stats = features.scaler_stats(cleaned).first().asDict()
        means = {c: stats[f"{c}_mean"] for c in PREDICTORS}
        stds = {c: stats[f"{c}_std"] for c in PREDICTORS}
        tagged = split_rows(cleaned, PREDICTORS + [LABEL])
        z = tagged.select("split", LABEL, *[_z(c, means, stds).alias(f"_z_{c}") for c in PREDICTORS])
        vec = VectorAssembler(inputCols=[f"_z_{c}" for c in PREDICTORS], outputCol="_features").transform(
            z.where(F.col("split") == "train"))
        lr = LinearRegression(featuresCol="_features", labelCol=LABEL, solver="normal", regParam=0.0,
                              elasticNetParam=0.0, standardization=False, fitIntercept=True)
        model = lr.fit(vec)
        facts = {
            "model": "linear", "intercept": float(model.intercept),
            "coefficients": [float(b) for b in model.coefficients.toArray()],
            "means": means, "stds": stds, "envelope": envelope(cleaned), **_counts(tagged),
        }
    finally:
        cleaned.unpersist()
    return facts, model


def _z(c: str, means: dict, stds: dict) -> Column:
    m, s = means[c], stds[c]
    if m is None:
        return F.lit(None).cast("double")
    return features.z_expr(F.col(c), F.lit(m), F.lit(s if s is not None else 0.0))


def linear_expr(facts: dict[str, Any]) -> Column:
    """Linear prediction in ppm as one column expression."""
    out = F.lit(facts["intercept"])
    for c, b in zip(PREDICTORS, facts["coefficients"]):
        out = out + F.lit(b) * _z(c, facts["means"], facts["stds"])
    return out


def _tree_data(readings: DataFrame) -> tuple[dict[str, int], list[list[float]], RDD]:
    """Split sizes, the limits of the predictors' bins, and the training rows sorted by bins."""
    tagged = split_rows(readings.select("reading_id", *PREDICTORS, LABEL), PREDICTORS + [LABEL])
    counts, train = _counts(tagged), tagged.where(F.col("split") == "train")
    if not counts["train_rows"]:
        raise ValueError("no complete rows to fit trees on")
    cuts = trees.cut_points(train)
    return counts, cuts, trees.cell_blocks(train, cuts, counts["train_rows"])


def fit_forest(readings: DataFrame) -> tuple[dict[str, Any], Any]:
    """Random forest on uncleaned complete rows of the training split."""
    counts, cuts, blocks = _tree_data(readings)
    # with replacement: the number of times a row is drawn follows the Poisson distribution of mean 1
    up_to = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    times = np.searchsorted(up_to, (np.arange(2**16) + 0.5) / 2**16).astype(float)
    try:
        seeds = {k: FOREST["seed"] + k for k in range(FOREST["trees"])}
        nodes = trees.fit_trees(blocks, seeds, times, cuts, FOREST["max_depth"], FOREST["min_leaf"])
        model = trees.forest_model(readings.sparkSession.createDataFrame(nodes, trees.NODES), FOREST["trees"], maxDepth=FOREST["max_depth"],
                                   minInstancesPerNode=FOREST["min_leaf"], seed=FOREST["seed"])
    finally:
        blocks.unpersist()
    facts = {"model": "forest", "trees": FOREST["trees"], "max_depth": FOREST["max_depth"],
             "envelope": envelope(readings), **counts}
    return facts, model


def additive_model(members: list[DecisionTreeRegressionModel], weight: float) -> GBTRegressionModel:
    """Fitted trees as one MLlib model that adds up their predictions, each times the same weight."""
    sc = SparkContext._active_spark_context
    kind = sc._jvm.org.apache.spark.ml.regression
    parts = sc._gateway.new_array(kind.DecisionTreeRegressionModel, len(members))
    weights = sc._gateway.new_array(sc._jvm.double, len(members))
    for i, tree in enumerate(members):
        parts[i], weights[i] = tree._java_obj, weight
    return GBTRegressionModel(kind.GBTRegressionModel(f"boosted-{uuid.uuid4().hex[:12]}", parts, weights, len(PREDICTORS)))


def boost(spark: SparkSession, blocks: RDD, cuts: list[list[float]], rounds: int) -> tuple[float, GBTRegressionModel]:
    """Mean of the label, and the trees that each take one small step from it towards the labels.

    Each tree fits what the earlier ones left over, on a fresh draw of the rows.
    What they predict is the same throughout a cell, so one table of all cells
    tells every task what is left.
    """
    total, n = blocks.map(lambda b: (float(b[3].sum()), len(b[3]))).reduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
    start = total / n
    made = np.full(trees.CELLS, start)
    times = (np.arange(2**16) < BOOSTED["subsample"] * 2**16).astype(float)
    nodes: list[tuple] = []
    for k in range(rounds):
        shared = spark.sparkContext.broadcast(made)
        tree = trees.fit_trees(blocks, {0: BOOSTED["seed"] + k}, times, cuts, BOOSTED["max_depth"], BOOSTED["min_leaf"], shared).values().collect()
        shared.destroy()
        trees.add_tree(made, tree, cuts, BOOSTED["learning_rate"])
        nodes += [(k, node) for node in tree]
    forest = trees.forest_model(spark.createDataFrame(nodes, trees.NODES), rounds, maxDepth=BOOSTED["max_depth"],
                                minInstancesPerNode=BOOSTED["min_leaf"], seed=BOOSTED["seed"])
    return start, additive_model(forest.trees, BOOSTED["learning_rate"])


def fit_boosted(readings: DataFrame) -> tuple[dict[str, Any], Any]:
    """Gradient-boosted trees on uncleaned complete rows of the training split."""
    counts, cuts, blocks = _tree_data(readings)
    try:
        start, model = boost(readings.sparkSession, blocks, cuts, BOOSTED["rounds"])
    finally:
        blocks.unpersist()
    facts = {"model": "boosted", "rounds": BOOSTED["rounds"], "max_depth": BOOSTED["max_depth"], "start": start,
             "learning_rate": BOOSTED["learning_rate"], "envelope": envelope(readings), **counts}
    return facts, model


def fit_seasonal(readings: DataFrame) -> tuple[dict[str, Any], Any]:
    """Seasonal model on complete, timestamped rows of the training split."""
    tagged = split_rows(readings, ["ts"] + PREDICTORS + [LABEL])
    train = tagged.where(F.col("split") == "train").select("ts", *PREDICTORS, LABEL)
    params = seasonal.fit(train)
    facts = {"model": "seasonal", "params": params.to_dict(), "envelope": envelope(readings), **_counts(tagged)}
    return facts, None


FITTERS: dict[str, Callable[[DataFrame], tuple[dict[str, Any], Any]]] = {
    "linear": fit_linear, "forest": fit_forest, "boosted": fit_boosted, "seasonal": fit_seasonal,
}


def outlier_report(readings: DataFrame) -> list[dict[str, Any]]:
    """The raw-input outlier summary every training run reports."""
    return [r.asDict() for r in quality.outlier_summary(readings).collect()]


def fit(name: str, readings: DataFrame) -> StoredModel:
    """Fit one model and evaluate it on its test split, without saving it.

    The columns that this takes are kept while it lasts, as it passes over them many times.
    """
    rows = readings.select("reading_id", "ts", *PREDICTORS, LABEL).persist()
    try:
        facts, mllib = FITTERS[name](rows)
        scored = predict(StoredModel(name, "", facts, mllib), test_rows(rows))
        facts["metrics"] = _test_metrics(scored)
        facts["outliers"] = outlier_report(rows)
    finally:
        rows.unpersist()
    facts["trained_at"] = dt.datetime.now().replace(microsecond=0).isoformat(sep=" ")
    return StoredModel(name, "", facts, mllib)


def train(store: ModelStore, name: str, readings: DataFrame) -> StoredModel:
    """Fit one model and save it as the current version."""
    m = fit(name, readings)
    return StoredModel(name, store.save(name, m.facts, m.mllib), m.facts, m.mllib)


def load(store: ModelStore, name: str) -> StoredModel | None:
    return store.load(name, LOADERS[name])


def load_or_train(store: ModelStore, name: str, readings: DataFrame) -> StoredModel:
    """The current model, fitted first if none was saved."""
    return load(store, name) or train(store, name, readings)


# ---------------------------------------------------------------- scoring


def predict(model: StoredModel, df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add ``_pred``, the model's gas prediction in ppm; null when a predictor is null."""
    complete = _complete(PREDICTORS)
    if model.name == "linear":
        return df.withColumn("_pred", F.when(complete, linear_expr(model.facts)))
    if model.name == "seasonal":
        params = seasonal.SeasonalParams.from_dict(model.facts["params"])
        out = seasonal.add_prediction(df, ts_col, params, "_p")
        return out.withColumn("_pred", F.when(complete & F.col(ts_col).isNotNull(), F.col("_p"))).drop("_p")
    cols = df.columns
    m = model.mllib.copy()
    m.setFeaturesCol("_features").setPredictionCol("_p")
    out = m.transform(assemble(df))
    start = F.lit(float(model.facts.get("start", 0.0)))
    return out.withColumn("_pred", F.when(complete, start + F.col("_p"))).select(*cols, "_pred")


def forest_leaf_table(model: StoredModel, store: ModelStore) -> DataFrame:
    """One row holding every tree's leaf values, in leaf-index order (left to right).

    Its size is bounded by the model (trees × 2^depth leaves), never by the data,
    so it is safe to broadcast.
    """
    spark = store.spark
    nodes = spark.read.parquet(f"{store.path(model.name, model.version)}/mllib/data")
    leaves = nodes.where(F.col("nodeData.leftChild") == -1).select(
        "treeID", F.col("nodeData.id").alias("id"), F.col("nodeData.prediction").alias("p"))
    per_tree = leaves.groupBy("treeID").agg(F.sort_array(F.collect_list(F.struct("id", "p"))).alias("l"))
    per_tree = per_tree.select("treeID", F.transform("l", lambda s: s["p"]).alias("preds"))
    return per_tree.agg(F.sort_array(F.collect_list(F.struct("treeID", "preds"))).alias("_x")).select(
        F.transform("_x", lambda s: s["preds"]).alias("_leaf_table"))


def forest_spread(model: StoredModel, store: ModelStore, df: DataFrame) -> DataFrame:
    """Add ``_pred`` (mean of tree predictions) and ``_tree_sd`` (their population std), in ppm."""
    cols = df.columns
    n = int(model.facts.get("trees", FOREST["trees"]))
    m = model.mllib.copy()
    m.setFeaturesCol("_features").setPredictionCol("_p").setLeafCol("_leaves")
    out = m.transform(assemble(df)).withColumn("_lv", vector_to_array("_leaves"))
    out = out.crossJoin(F.broadcast(forest_leaf_table(model, store)))
    preds = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.element_at(
        F.element_at("_leaf_table", i + 1), F.element_at("_lv", i + 1).cast("int") + 1))
    out = out.withColumn("_tp", preds)
    mean = F.aggregate("_tp", F.lit(0.0), lambda a, b: a + b) / F.lit(float(n))
    out = out.withColumn("_tm", mean)
    var = F.aggregate("_tp", F.lit(0.0), lambda a, b: a + (b - F.col("_tm")) ** 2) / F.lit(float(n))
    complete = _complete(PREDICTORS)
    return out.select(*cols, F.when(complete, F.col("_tm")).alias("_pred"),
                      F.when(complete, F.sqrt(var)).alias("_tree_sd"))


def tree_importances(model: StoredModel, store: ModelStore) -> DataFrame:
    """Impurity importance per predictor: squared-error reduction summed over all
    splits of all trees, divided by its total."""
    spark = store.spark
    nodes = spark.read.parquet(f"{store.path(model.name, model.version)}/mllib/data")
    inner = nodes.where(F.col("nodeData.leftChild") != -1).select(
        F.col("nodeData.split.featureIndex").alias("f"),
        (F.col("nodeData.gain") * F.element_at("nodeData.impurityStats", 1)).alias("g"))
    per = inner.groupBy("f").agg(F.sum("g").alias("g"))
    names = F.array(*[F.lit(c) for c in PREDICTORS])
    frame = spark.range(len(PREDICTORS)).select(F.col("id").cast("int").alias("f"))
    out = frame.join(per, on="f", how="left").withColumn("g", F.coalesce(F.col("g"), F.lit(0.0)))
    total = out.agg(F.sum("g").alias("_total"))
    out = out.crossJoin(F.broadcast(total))
    return out.select(
        F.lit(model.name).alias("model"), F.element_at(names, F.col("f") + 1).alias("feature"),
        F.when(F.col("_total") > 0, F.col("g") / F.col("_total")).otherwise(F.lit(0.0)).alias("importance"),
    )


def model_names() -> list[str]:
    return list(MODEL_ORDER)
