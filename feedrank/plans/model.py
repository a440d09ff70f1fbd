"""The linear click model: a fixed, ordered feature list with standardisation statistics.

P(open) = 1 / (1 + exp(-z)),  z = intercept + sum_i w_i * (x_i - mean_i) / std_i

with booleans as 0/1, a null feature taken as 0 before standardising, and a term of 0 when
std_i is null or 0.  The model is a handful of numbers, so it is held on the driver and
scoring is one generated column expression that runs inside whole-stage codegen.  It is
stored as a one-row-per-term Parquet table (position 0 is the intercept), and the feature
order always comes from that stored list.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.schema import INTERCEPT, WEIGHTS_SCHEMA, feature_entity


@dataclass(frozen=True)
class ClickModel:
    features: tuple[str, ...]
    means: tuple[float | None, ...]
    stds: tuple[float | None, ...]
    weights: tuple[float, ...]
    intercept: float

    @staticmethod
    def from_table(table: DataFrame) -> ClickModel:
        """Read a weights table (position, feature_name, train_mean, train_std, weight)."""
        rows = sorted(table.select("position", "feature_name", "train_mean", "train_std", "weight").collect())
        terms = [r for r in rows if r["position"] != 0]
        intercept = next(r["weight"] for r in rows if r["position"] == 0)
        return ClickModel(
            features=tuple(r["feature_name"] for r in terms),
            means=tuple(_num(r["train_mean"]) for r in terms),
            stds=tuple(_num(r["train_std"]) for r in terms),
            weights=tuple(float(r["weight"]) for r in terms),
            intercept=float(intercept),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(0, INTERCEPT, "bias", None, None, self.intercept)]
        for i, name in enumerate(self.features):
            rows.append((i + 1, name, feature_entity(name), self.means[i], self.stds[i], self.weights[i]))
        return spark.createDataFrame(rows, WEIGHTS_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_table(spark).coalesce(1).write.mode("errorifexists").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> ClickModel:
        return ClickModel.from_table(spark.read.parquet(path))

    def logit(self) -> Column:
        """z as a column over the feature columns (raw values; filled and standardised here)."""
        z = F.lit(self.intercept)
        for name, mean, std, w in zip(self.features, self.means, self.stds, self.weights):
            if std is None or std == 0 or mean is None:
                continue
            z = z + F.lit(w) * ((model_value(name) - F.lit(mean)) / F.lit(std))
        return z

    def score(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.logit()))


def _num(value) -> float | None:
    if value is None:
        return None
    value = float(value)
    return None if math.isnan(value) else value


def model_value(name: str) -> Column:
    """A feature as the model sees it: a double, booleans 0/1, null and NaN as 0."""
    x = F.col(name).cast("double")
    return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)
