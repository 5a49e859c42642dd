"""Linear regression for predicting model call latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightmill.functions.times import DAY, epoch_micros
from insightmill.operators.joins import join_dimension
from insightmill.plans.traces.usage import read_calls
from insightmill.sources import Source, Warehouse, materialize

# Short aliases for the regression features (x, z) and target (y).
_VARIABLES = {"x": "input_tokens", "z": "output_tokens", "y": "latency_ms"}
# Pseudo-count, in calls, that shrinks each model's statistics toward those pooled over all models.
_POOLING_WEIGHT = 5


def latency_regression(
    spark: SparkSession,
    source: Source,
    *,
    test_days: int = 14,
    output: Warehouse | None = None,
) -> DataFrame:
    """Regress latency on token counts for each model and predict it for the most recent calls.

    Calls from the last `test_days` days are held out of training. Overwrites `latency_model`.
    """
    output = output or Warehouse.scratch(spark)
    columns = ("model_name", "started_at", "error_code", *_VARIABLES.values())
    calls = read_calls(spark, source, *columns)
    valid_calls = materialize(
        calls.filter("error_code IS NULL").drop("error_code").dropna(), "calls"
    )
    start_micros = epoch_micros("started_at")
    is_test = (
        valid_calls.agg(F.max(start_micros)).scalar() - start_micros < test_days * DAY
    )
    model = output.table("latency_model").replace(
        fit_latency(valid_calls.filter(~is_test))
    )
    predictions = predict_latency(valid_calls.filter(is_test), model)
    return predictions.select("span_id", "latency_ms", "predicted_ms")


def fit_latency(calls: DataFrame) -> DataFrame:
    """Fit a least-squares regression per `model_name`, plus a pooled fit with a null name.

    Coefficients are solved from covariances computed for all models in a single aggregation.
    Models with fewer calls are shrunk more strongly toward the pooled fit, and a small ridge
    penalty keeps the solution defined when a token count has zero variance.
    """
    observations = calls.selectExpr(
        "model_name",
        *(f"double({name}) AS {alias}" for alias, name in _VARIABLES.items()),
    )
    covariance_pairs = ("xx", "zz", "xz", "xy", "zy")
    agg_exprs = [
        "count(*) AS calls",
        *(f"avg({alias}) AS {alias}" for alias in _VARIABLES),
        *(f"covar_pop({a}, {b}) AS {a}{b}" for a, b in covariance_pairs),
    ]
    moments = materialize(
        observations.rollup("model_name").agg(*map(F.expr, agg_exprs)), "moments"
    )
    pooled = moments.filter("model_name IS NULL").select(F.struct("*")).scalar()
    weight = _POOLING_WEIGHT / (F.col("calls") + _POOLING_WEIGHT)
    smoothed_moments = moments.withColumns({"pool": pooled, "w": weight}).selectExpr(
        "model_name",
        "calls",
        *(f"(1 - w) * {a} + w * pool.{a} AS {a}" for a in _VARIABLES),
        *(
            f"(1 - w) * {a}{b} + w * pool.{a}{b}"
            f" + w * (1 - w) * ({a} - pool.{a}) * ({b} - pool.{b}) AS {a}{b}"
            for a, b in covariance_pairs
        ),
    )
    ridge = {name: 1.000001 * F.col(name) + 0.000001 for name in ("xx", "zz")}
    return smoothed_moments.withColumns(ridge).selectExpr(
        "model_name",
        "calls",
        "(xy * zz - zy * xz) / (xx * zz - xz * xz) AS ms_per_input_token",
        "(zy * xx - xy * xz) / (xx * zz - xz * xz) AS ms_per_output_token",
        "y - ms_per_input_token * x - ms_per_output_token * z AS fixed_ms",
    )


def predict_latency(calls: DataFrame, model: DataFrame) -> DataFrame:
    """Add a non-negative `predicted_ms`. Unseen models fall back to the pooled coefficients."""
    coefficients = F.struct(
        "fixed_ms", "ms_per_input_token", "ms_per_output_token"
    ).alias("line")
    pooled = model.filter("model_name IS NULL").select(coefficients).scalar()
    prediction = """
        greatest(0, line.fixed_ms + line.ms_per_input_token * input_tokens
                                  + line.ms_per_output_token * output_tokens) AS predicted_ms"""
    return (
        join_dimension(
            calls,
            model.select("model_name", coefficients),
            ["model_name"],
            ["span_id"],
            "left",
        )
        .withColumn("line", F.coalesce("line", pooled))
        .selectExpr(*calls.columns, prediction)
    )
