"""Model jobs: training, evaluation, comparison and the model-backed answers.

Models live in a store inside the data folder's workspace in the shared
folder. Jobs that need a model load the current version and fit it first
only when none was saved, so a fleet of jobs shares one fit per model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firedamp.functions.units import ppm_to_percent
from firedamp.operators import evaluate, features, models, nearest, profile, scoring, seasonal
from firedamp.operators.store import ModelStore, StoredModel
from firedamp.plans.profiling import readings
from firedamp.plans.requests import validated
from firedamp.schema import MODEL_ORDER, PPM_PER_PERCENT, PREDICTORS
from firedamp.session import workspace
from firedamp.sources.readings import load_readings
from firedamp.sources.requests import rejected_requests, valid_requests


# Layout version of stored facts; a new layout lives beside, never over, an old one.
STORE_LAYOUT = "v1"


def store_for(spark: SparkSession, data_dir: str) -> ModelStore:
    return ModelStore(spark, f"{workspace(spark, data_dir)}/models-{STORE_LAYOUT}")


def current_model(spark: SparkSession, data_dir: str, name: str) -> StoredModel:
    """The saved model, fitted on the folder's readings first if none exists."""
    return models.load_or_train(store_for(spark, data_dir), name, readings(spark, data_dir))


def current_models(spark: SparkSession, data_dir: str) -> tuple[dict[str, StoredModel | None], dict[str, str]]:
    """Every model, each loaded or fitted on its own; a failure is reported, not raised."""
    loaded, errors = {}, {}
    for n in MODEL_ORDER:
        try:
            loaded[n] = current_model(spark, data_dir, n)
        except Exception as exc:
            loaded[n], errors[n] = None, f"{type(exc).__name__}: {exc}"
    return loaded, errors


# ---------------------------------------------------------------- training inputs


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four predictors of every reading, centred and scaled."""
    return features.standardize(readings(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading tagged train or test (80/20, seed 42)."""
    cols = ["reading_id", "batch_id", "sensor_id", "ts", *PREDICTORS, "gas_ppm"]
    return features.holdout_split(readings(spark, data_dir).select(*cols))


def prepare_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings cleaned for the linear model.

    The outlier summary, imputation report and correction audit go to the workspace.
    """
    cleaned, reports = features.prepare_training(readings(spark, data_dir))
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{workspace(spark, data_dir)}/training_reports/{name}")
    return cleaned


def preprocessing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier, imputation and correction steps of each model's training run."""
    rd = readings(spark, data_dir)
    _, reports = features.prepare_training(rd)
    rows = rd.agg(F.count(F.lit(1)).alias("_rows"))
    outl = reports["outliers"].select(
        "column_name", F.lit(None).cast("string").alias("method"),
        F.col("outlier_count").alias("count"), F.col("outlier_percent").alias("percent"))
    frames = [outl.select(F.lit(m).alias("model"), F.lit("outliers").alias("stage"), "*") for m in MODEL_ORDER]
    imp = reports["imputation"].crossJoin(rows).select(
        F.lit("linear").alias("model"), F.lit("imputation").alias("stage"), "column_name", "method",
        F.col("imputed_count").alias("count"), F.try_divide(F.lit(100.0) * F.col("imputed_count"), F.col("_rows")).alias("percent"))
    corr = reports["correction"].groupBy("column_name").agg(F.count(F.lit(1)).alias("count")).crossJoin(rows).select(
        F.lit("linear").alias("model"), F.lit("correction").alias("stage"), "column_name",
        F.lit("median").alias("method"), "count", F.try_divide(F.lit(100.0) * F.col("count"), F.col("_rows")).alias("percent"))
    out = frames[0]
    for f in frames[1:] + [imp, corr]:
        out = out.unionByName(f)
    return out.select("model", "stage", "column_name", "method", F.col("count").cast("bigint"), "percent")


# ---------------------------------------------------------------- training jobs


def _fit(spark: SparkSession, data_dir: str, name: str) -> StoredModel:
    return models.train(store_for(spark, data_dir), name, readings(spark, data_dir))


def train_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the linear model; one row per term with the split sizes."""
    m = _fit(spark, data_dir, "linear")
    f = m.facts
    terms = [("intercept", f["intercept"])] + list(zip(PREDICTORS, f["coefficients"]))
    rows = [(t, float(c), f["train_rows"], f["test_rows"], f["dropped_rows"]) for t, c in terms]
    return spark.createDataFrame(rows, "term string, coefficient double, train_rows bigint, test_rows bigint, "
                                       "dropped_rows bigint")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the random forest; one row of settings and split sizes."""
    f = _fit(spark, data_dir, "forest").facts
    return spark.createDataFrame(
        [("forest", f["trees"], f["max_depth"], f["train_rows"], f["test_rows"], f["dropped_rows"])],
        "model string, trees int, max_depth int, train_rows bigint, test_rows bigint, dropped_rows bigint")


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the boosted trees; one row of settings and split sizes."""
    f = _fit(spark, data_dir, "boosted").facts
    return spark.createDataFrame(
        [("boosted", f["rounds"], f["max_depth"], f["learning_rate"], f["train_rows"], f["test_rows"],
          f["dropped_rows"])],
        "model string, rounds int, max_depth int, learning_rate double, train_rows bigint, test_rows bigint, "
        "dropped_rows bigint")


def train_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the seasonal model; its settings, fit size and test accuracy."""
    f = _fit(spark, data_dir, "seasonal").facts
    p = f["params"]
    met = f["metrics"]
    return spark.createDataFrame(
        [("seasonal", len(p["changepoints"]), ",".join(s[0] for s in p["seasons"]), f["train_rows"], f["test_rows"],
          f["dropped_rows"], met.get("rmse"), met.get("r2"), float(p["sigma"]))],
        "model string, changepoints int, seasons string, train_rows bigint, test_rows bigint, dropped_rows bigint, "
        "test_rmse double, test_r2 double, residual_sd_ppm double")


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed linear coefficients in gas percent per standard deviation, ranked by size."""
    f = current_model(spark, data_dir, "linear").facts
    coefs = [float(b) / PPM_PER_PERCENT for b in f["coefficients"]]
    # four model coefficients, already on the driver: rank them there
    order = sorted(range(len(coefs)), key=lambda i: (-abs(coefs[i]), i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(c, coefs[i], rank[i]) for i, c in enumerate(PREDICTORS)]
    return spark.createDataFrame(rows, "feature string, coefficient_percent double, abs_rank int")


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each predictor in the forest and boosted models."""
    store = store_for(spark, data_dir)
    rd = readings(spark, data_dir)
    parts = [models.tree_importances(models.load_or_train(store, n, rd), store) for n in ("forest", "boosted")]
    return parts[0].unionByName(parts[1])


def seasonal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend and the seasonal-plus-regressor remainder of the seasonal fit, per training row, in ppm."""
    m = current_model(spark, data_dir, "seasonal")
    p = seasonal.SeasonalParams.from_dict(m.facts["params"])
    tagged = models.split_rows(readings(spark, data_dir), ["ts"] + PREDICTORS + ["gas_ppm"])
    train = tagged.where(F.col("split") == "train")
    scored = seasonal.add_prediction(train, "ts", p, "predicted", "trend")
    return scored.select("reading_id", "sensor_id", "ts", "trend", (F.col("predicted") - F.col("trend")).alias("seasonal"),
                         "predicted", F.col("gas_ppm").alias("actual"))


# ---------------------------------------------------------------- evaluation and comparison


def _scored(spark: SparkSession, data_dir: str) -> evaluate.Scores:
    loaded, errors = current_models(spark, data_dir)
    return evaluate.score_all_models(models.test_rows(readings(spark, data_dir)), loaded, errors)


def score_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model's prediction of every test row, or its failure."""
    return _scored(spark, data_dir).rows


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, MAE and R² of each model on the shared test split, gas in percent."""
    return evaluate.regression_metrics(_scored(spark, data_dir).rows)


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted gas percent of every test row and model."""
    return evaluate.predicted_vs_actual(_scored(spark, data_dir).rows)


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual (actual minus predicted gas percent) of every test row and model."""
    return evaluate.residuals(_scored(spark, data_dir).rows)


def residual_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro–Wilk test of each model's test residuals."""
    return evaluate.residual_normality(_scored(spark, data_dir).rows)


def model_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's test error with and without predictor-outlier rows, as a robustness score."""
    return evaluate.model_robustness(_scored(spark, data_dir).rows, models.test_rows(readings(spark, data_dir)))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or fit every model, score the shared test split and compare them."""
    loaded, errors = current_models(spark, data_dir)
    test = models.test_rows(readings(spark, data_dir))
    scores = evaluate.score_all_models(test, loaded, errors)
    facts = spark.createDataFrame([(n, loaded[n] and loaded[n].facts.get("train_rows"), scores.errors.get(n)) for n in MODEL_ORDER],
                                  "model string, train_rows bigint, error string")
    return spark.createDataFrame(evaluate.model_comparison(scores.rows, test, facts, scores.times).collect(), evaluate.COMPARISON_SCHEMA)


def predictor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each model's mean prediction changes with one predictor while all else stays as measured."""
    return evaluate.predictor_effects(readings(spark, data_dir), current_models(spark, data_dir)[0])


def comparison_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart-ready rows of the model comparison."""
    return evaluate.comparison_series(model_comparison(spark, data_dir))


def best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best model per metric with the average and the number of models compared."""
    return evaluate.best_models(model_comparison(spark, data_dir))


def stored_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics saved with each stored model, latest version only."""
    table = store_for(spark, data_dir).facts_table(MODEL_ORDER)
    f = F.col("facts")
    return table.select(
        "model",
        *[F.get_json_object(f, f"$.metrics.{k}").cast("double").alias(k) for k in ("mse", "rmse", "mae", "r2")],
        F.get_json_object(f, "$.train_rows").cast("bigint").alias("train_rows"),
        F.coalesce(F.get_json_object(f, "$.metrics.test_rows"), F.get_json_object(f, "$.test_rows")).cast("bigint").alias("test_rows"),
        F.to_timestamp_ntz(F.get_json_object(f, "$.trained_at")).alias("trained_at"),
    )


# ---------------------------------------------------------------- model-backed answers


def _predict_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_requests(validated(spark, data_dir), "predict")


def _envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.training_envelope(readings(spark, data_dir))


def forest_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest prediction of each forest request as the trees' mean ± 1.96 tree std."""
    store = store_for(spark, data_dir)
    m = models.load_or_train(store, "forest", readings(spark, data_dir))
    req = _predict_rows(spark, data_dir).where(F.col("model") == "forest")
    out = scoring.forest_answer(req, m, store, _envelope(spark, data_dir))
    return out.select("request_id", "received_at", "predicted", "tree_std", "lower", "upper",
                      F.col("score").alias("reliability_score"), F.col("level").alias("reliability_level"))


def seasonal_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal prediction of each seasonal request at its arrival time, with the 95% interval."""
    req = _predict_rows(spark, data_dir).where(F.col("model") == "seasonal")
    out = scoring.seasonal_answer(req, current_model(spark, data_dir, "seasonal"), "received_at")
    return out.select("request_id", "received_at", "predicted", "lower", "upper", "width_percent")


def reliability_with_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability of each seasonal request including the interval-width penalty."""
    req = _predict_rows(spark, data_dir).where(F.col("model") == "seasonal")
    answered = scoring.seasonal_answer(req, current_model(spark, data_dir, "seasonal"), "received_at")
    out = scoring.with_interval_reliability(answered, _envelope(spark, data_dir))
    return out.select("request_id", "received_at", "width_percent", "interval_penalty", "score", "level")


def score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every valid prediction request with its model's prediction and reliability.

    Invalid requests are written, with their missing field, to the workspace's
    rejected output.
    """
    write_rejected(spark, data_dir, "predict")
    loaded, _ = current_models(spark, data_dir)
    return scoring.answer_predict(validated(spark, data_dir), loaded, store_for(spark, data_dir),
                                  _envelope(spark, data_dir))


def served_accuracy(spark: SparkSession, data_dir: str, within_minutes: float = 60.0) -> DataFrame:
    """Each answered prediction request beside the gas its sensor measured nearest to its arrival.

    Log lines of one request and arrival count once. A summary per model goes to the workspace.
    """
    loaded, _ = current_models(spark, data_dir)
    asked = validated(spark, data_dir).where("sensor_id is not null").dropDuplicates(["request_id", "received_at"])
    answers = scoring.answer_predict(asked, loaded, store_for(spark, data_dir), _envelope(spark, data_dir), ["sensor_id"])
    later = load_readings(spark, f"{data_dir.rstrip('/')}/later_readings.parquet")
    keep = ["request_id", "received_at", "sensor_id", "model", "predicted"]
    found = nearest.nearest_reading(answers, readings(spark, data_dir).unionByName(later), "received_at", 60.0 * within_minutes, keep)
    actual = ppm_to_percent(F.col("gas_ppm"))
    root = f"{workspace(spark, data_dir)}/served"
    found.select(*keep, "reading_id", "gap_seconds", actual.alias("actual"), (actual - F.col("predicted")).alias("error")).write.mode("overwrite").parquet(f"{root}/requests")
    compared = spark.read.parquet(f"{root}/requests")
    compared.groupBy("model").agg(F.count("error").alias("compared"), F.avg("error").alias("mean_error"), F.avg(F.abs("error")).alias("mean_absolute_error")).write.mode(
        "overwrite").parquet(f"{root}/summary")
    return compared


def write_rejected(spark: SparkSession, data_dir: str, endpoint: str) -> str:
    """Write the endpoint's invalid requests, with their missing field, to the workspace."""
    path = f"{workspace(spark, data_dir)}/rejected/{endpoint}"
    rejected_requests(validated(spark, data_dir), endpoint).write.mode("overwrite").parquet(path)
    return path


def calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted gas, drift terms, level with drift, severity and advice per calibration-error request."""
    write_rejected(spark, data_dir, "calibration_error")
    return scoring.answer_calibration(validated(spark, data_dir), current_model(spark, data_dir, "linear"))


def reading_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted gas, uncertainty terms, confidence, range and advice per reading-uncertainty request."""
    write_rejected(spark, data_dir, "reading_uncertainty")
    return scoring.answer_uncertainty(validated(spark, data_dir), current_model(spark, data_dir, "linear"))
