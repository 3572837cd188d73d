"""Window scoring: feature standardisation and the recurrent window classifier.

The classifier is a two-layer GRU (input 5, hidden 128, gate blocks r, z, n),
batch norm on the last step, a 128->64 layer with ReLU and a 64->3 layer with
softmax.  Its parameters are a small fixed table (about 160 thousand values,
1.3 MB as doubles); after their shapes are checked they are broadcast once,
and the windows of an Arrow batch are scored with batched matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.windows import FEATURES, SLOTS

# Parameters the classifier needs, by name.
GRU_LAYERS = 2
REQUIRED_PARAMS = [
    f"gru.{kind}_l{layer}"
    for layer in range(GRU_LAYERS)
    for kind in ("weight_ih", "weight_hh", "bias_ih", "bias_hh")
] + ["bn.weight", "bn.bias", "bn.running_mean", "bn.running_var",
     "fc1.weight", "fc1.bias", "fc2.weight", "fc2.bias"]
NOT_TRAINABLE = ["bn.running_mean", "bn.running_var", "bn.num_batches_tracked"]
BN_EPSILON = 1e-5
# Upper bound on parameter values accepted for broadcasting (about 80 MB as doubles).
MAX_PARAM_VALUES = 10_000_000
# Windows classified at once; the hidden states of more would take a worker's memory.
CLASSIFIED_AT_ONCE = 1024
SCORE_SCHEMA = "p0 double, p1 double, p2 double, label int"


def model_load_check(params: DataFrame) -> DataFrame:
    """Per stored parameter: expected and actual value counts, trainability and soundness."""
    expected = F.aggregate(F.col("shape"), F.lit(1).cast("bigint"),
                           lambda acc, x: acc * x.cast("bigint"))
    actual = F.size("param_values").cast("bigint")
    unsound = F.exists("param_values", lambda v: v.isNull() | F.isnan(v))
    return params.select(
        "param_name",
        expected.alias("expected_size"),
        actual.alias("actual_size"),
        (~F.col("param_name").isin(NOT_TRAINABLE)).alias("trainable"),
        ((expected == actual) & ~F.coalesce(unsound, F.lit(True))).alias("ok"))


class ModelCheckError(ValueError):
    """The stored classifier is incomplete or malformed; nothing is scored."""


@dataclass
class WindowModel:
    """Checked classifier weights, broadcast to executors."""

    weights: object  # pyspark Broadcast of dict[str, np.ndarray]


def load_window_model(spark: SparkSession, params: DataFrame) -> WindowModel:
    """Check the parameter table and broadcast the classifier weights.

    Raises ``ModelCheckError`` when a required parameter is missing or any
    parameter's shape, value count or values are unsound.
    """
    checks = model_load_check(params)
    bad = [r["param_name"] for r in checks.filter(~F.col("ok")).select("param_name").collect()]
    if bad:
        raise ModelCheckError(f"malformed classifier parameters: {sorted(bad)}")
    sizes = checks.agg(F.count(F.lit(1)).alias("n"), F.sum("actual_size").alias("values")).first()
    if sizes["n"] > 4 * len(REQUIRED_PARAMS) or (sizes["values"] or 0) > MAX_PARAM_VALUES:
        raise ModelCheckError("parameter table is larger than a window classifier")
    rows = params.filter(F.col("param_name").isin(REQUIRED_PARAMS)).collect()
    found = {r["param_name"]: np.asarray(r["param_values"], dtype=np.float64).reshape(
        tuple(r["shape"])) for r in rows}
    missing = [name for name in REQUIRED_PARAMS if name not in found]
    if missing:
        raise ModelCheckError(f"missing classifier parameters: {missing}")
    return WindowModel(spark.sparkContext.broadcast(found))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def _gru_layer(x: np.ndarray, w_ih, w_hh, b_ih, b_hh) -> np.ndarray:
    hidden = w_hh.shape[1]
    batch, steps, _ = x.shape
    h = np.zeros((batch, hidden))
    gi_all = x @ w_ih.T + b_ih
    out = np.empty((batch, steps, hidden))
    for t in range(steps):
        gi = gi_all[:, t, :]
        gh = h @ w_hh.T + b_hh
        r = _sigmoid(gi[:, :hidden] + gh[:, :hidden])
        z = _sigmoid(gi[:, hidden:2 * hidden] + gh[:, hidden:2 * hidden])
        n = np.tanh(gi[:, 2 * hidden:] + r * gh[:, 2 * hidden:])
        h = (1.0 - z) * n + z * h
        out[:, t, :] = h
    return out


def classify(weights: dict[str, np.ndarray], windows: np.ndarray) -> np.ndarray:
    """Class probabilities (B, 3) of scaled windows (B, steps, 5)."""
    seq = windows
    for layer in range(GRU_LAYERS):
        seq = _gru_layer(seq, weights[f"gru.weight_ih_l{layer}"], weights[f"gru.weight_hh_l{layer}"],
                         weights[f"gru.bias_ih_l{layer}"], weights[f"gru.bias_hh_l{layer}"])
    last = seq[:, -1, :]
    norm = ((last - weights["bn.running_mean"]) / np.sqrt(weights["bn.running_var"] + BN_EPSILON)
            * weights["bn.weight"] + weights["bn.bias"])
    hidden = np.maximum(norm @ weights["fc1.weight"].T + weights["fc1.bias"], 0.0)
    logits = hidden @ weights["fc2.weight"].T + weights["fc2.bias"]
    shifted = np.exp(logits - logits.max(axis=1, keepdims=True))
    return shifted / shifted.sum(axis=1, keepdims=True)


def classify_in_parts(weights: dict[str, np.ndarray], windows: np.ndarray) -> np.ndarray:
    """As ``classify``, in memory that doesn't grow with the number of windows."""
    return np.concatenate([classify(weights, windows[i:i + CLASSIFIED_AT_ONCE])
                           for i in range(0, len(windows), CLASSIFIED_AT_ONCE)])


def score_column(model: WindowModel, features: Column, slots: int = SLOTS) -> Column:
    """Struct (p0, p1, p2, label) of a flattened scaled matrix column."""
    broadcast = model.weights
    width = len(FEATURES)

    @F.pandas_udf(SCORE_SCHEMA)
    def _score(batch: pd.Series) -> pd.DataFrame:
        if len(batch) == 0:
            return pd.DataFrame({"p0": [], "p1": [], "p2": [], "label": []})
        x = np.stack([np.asarray(v, dtype=np.float64) for v in batch]).reshape(-1, slots, width)
        probs = classify_in_parts(broadcast.value, x)
        return pd.DataFrame({"p0": probs[:, 0], "p1": probs[:, 1], "p2": probs[:, 2],
                             "label": probs.argmax(axis=1).astype(np.int32)})

    return _score(features)


def read_scaler(params: DataFrame) -> list[tuple[float, float]]:
    """(mean, scale) per feature position 0-4 from the five-row scaler table."""
    rows = params.select("feature_pos", "mean", "scale").limit(len(FEATURES) + 1).collect()
    by_pos = {r["feature_pos"]: (float(r["mean"]), float(r["scale"])) for r in rows}
    if sorted(by_pos) != list(range(len(FEATURES))) or len(rows) != len(FEATURES):
        raise ValueError("scaler table must hold feature positions 0 to 4 once each")
    return [by_pos[i] for i in range(len(FEATURES))]


def scale_features(features: Column, scaler: list[tuple[float, float]],
                   slots: int = SLOTS) -> Column:
    """Flattened matrix standardised per feature: (x - mean) / scale; null and NaN stay."""
    width = len(FEATURES)
    means = F.array(*[F.lit(m) for m, _ in scaler])
    scales = F.array(*[F.lit(s) for _, s in scaler])
    return F.transform(features, lambda x, i: (x - F.element_at(means, i % width + 1))
                       / F.element_at(scales, i % width + 1))


def fit_scaler(readings: DataFrame) -> DataFrame:
    """Mean and population standard deviation per feature (0 replaced by 1)."""
    usable = [F.when(~F.isnan(F.col(f).cast("double")), F.col(f).cast("double")) for f in FEATURES]
    aggs = []
    for i, col in enumerate(usable):
        aggs += [F.avg(col).alias(f"m{i}"), F.stddev_pop(col).alias(f"s{i}")]
    stats = readings.agg(*aggs)
    names = ["traffic_volume", "avg_vehicle_speed", "vehicle_count_cars",
             "vehicle_count_trucks", "vehicle_count_bikes"]
    rows = F.array(*[F.struct(F.lit(i).alias("feature_pos"), F.lit(names[i]).alias("feature"),
                              F.col(f"m{i}").alias("mean"),
                              F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}"))
                              .alias("scale"))
                     for i in range(len(FEATURES))])
    return stats.select(F.inline(rows))


def feature_drift(readings: DataFrame, scaler: DataFrame) -> DataFrame:
    """Per hour and feature: usable and missing values, and how far mean and spread are from the scaler's.

    ``scaler`` holds feature_pos, feature, mean and scale.
    """
    hour = F.date_trunc("hour", "reading_time").alias("hour")
    values = [F.col(f).cast("double") for f in FEATURES]
    usable = [F.when(~F.isnan(v), v) for v in values]
    hourly = readings.groupBy(hour).agg(F.count(F.lit(1)).alias("n"), *[
        F.struct(F.lit(i).alias("feature_pos"), F.count(v).alias("used"), F.avg(v).alias("mean_used"),
                 F.stddev_pop(v).alias("spread")).alias(f"f{i}") for i, v in enumerate(usable)])
    each = hourly.select("hour", "n", F.inline(F.array(*[f"f{i}" for i in range(len(FEATURES))])))
    scale = F.when(F.col("scale") == 0, 1.0).otherwise(F.col("scale"))
    return each.join(scaler, "feature_pos").select(
        "hour", "feature_pos", "feature", "used", (F.col("n") - F.col("used")).alias("missing"),
        ((F.col("mean_used") - F.col("mean")) / scale).alias("mean_shift"), (F.col("spread") / scale).alias("spread_ratio"))
