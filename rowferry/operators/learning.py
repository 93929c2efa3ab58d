"""Models trained on past errors and loads, for cases that rules and heuristics do not cover.

Names and tokens are hashed into a fixed number of features, so model size does not grow with the data, unseen
values need no special handling, and no message text is stored with a model. Training is deterministic.
"""

import json
import math
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    concat_ws,
    count,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log1p,
    lower,
    substring,
    when,
)

from rowferry.functions.connection_rules import normalize_backend
from rowferry.functions.wording import tokenize_message
from rowferry.storage import Folder
from rowferry.workspace import materialise_measured

# Round predictions so that floating-point summation order does not affect the results.
_DECIMALS = 6
_MAX_DURATION_MS = float(2**31)


@dataclass(frozen=True)
class Model:
    """A fitted pipeline (None if the labels have no variance) and the constant `baseline` it is evaluated against."""

    pipeline: PipelineModel | None
    baseline: float

    def save(self, spark: SparkSession, path: str) -> None:
        folder = Folder(spark, path)
        if self.pipeline is not None:
            self.pipeline.write().save(folder.path("stages"))
        folder.write_text("model.json", json.dumps({"baseline": self.baseline}))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        folder = Folder(spark, path)
        baseline = json.loads(folder.read_text("model.json"))["baseline"]
        return cls(
            (
                PipelineModel.load(folder.path("stages"))
                if folder.exists("stages")
                else None
            ),
            baseline,
        )


class RecoveryModel(Model):
    """Predicts the probability that an error recovers on retry. The baseline is the overall recovery rate."""

    @classmethod
    def fit(cls, errors: DataFrame) -> Self:
        """Fit a logistic regression on errors with a `recovered` label, grouping identical examples into weighted rows."""
        labelled = errors.filter(col("recovered").isNotNull())
        label = col("recovered").cast("double")
        training_data = labelled.groupBy(
            _error_terms().alias("terms"), label.alias("label")
        ).count()
        training_data, metrics = materialise_measured(
            training_data, share=_weighted_mean_label()
        )
        base_rate = metrics["share"] or 0.0
        if base_rate in (0.0, 1.0):
            return cls(None, base_rate)
        hasher = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=2**14, binary=True
        )
        estimator = LogisticRegression(
            weightCol="count", regParam=0.02, maxIter=20, tol=1e-4
        )
        return cls(_fit(hasher, estimator, training_data), base_rate)

    def predict(self, errors: DataFrame) -> DataFrame:
        """Add the predicted recovery probability as `recovery_chance`."""
        if self.pipeline is None:
            return errors.withColumn("recovery_chance", lit(self.baseline))
        scored = self.pipeline.transform(errors.withColumn("terms", _error_terms()))
        probability = F.round(vector_to_array(col("probability"))[1], _DECIMALS)
        return scored.select(*errors.columns, probability.alias("recovery_chance"))

    def quality(self) -> dict[str, Column]:
        """Return aggregates over the `predict` output for the Brier score of the model and its baseline."""
        label = col("recovered").cast("double")
        return {
            "labelled": count(label),
            "model_error": avg((col("recovery_chance") - label) ** 2),
            "baseline_error": avg((label - self.baseline) ** 2),
        }


class DurationModel(Model):
    """Predicts a chunk's load duration. The baseline is the geometric mean of all durations."""

    @classmethod
    def fit(cls, chunks: DataFrame) -> Self:
        """Fit a linear regression on the log duration of timed chunks, with a factor per table and a size curve per method.

        Chunks with identical features are grouped into one weighted row, which gives the same least-squares fit.
        """
        grouped_chunks = chunks.filter(col("elapsed_ms") >= 0).groupBy(
            "target_table", "load_method", "chunk_rows"
        )
        training_data, metrics = materialise_measured(
            grouped_chunks.agg(
                avg(log1p("elapsed_ms")).alias("label"), count("*").alias("count")
            ),
            mean=_weighted_mean_label(),
            varies=F.max("label") - F.min("label") > 10**-_DECIMALS,
        )
        baseline_ms = round(math.expm1(metrics["mean"] or 0.0), 2)
        if not metrics["varies"]:
            return cls(None, baseline_ms)
        hasher = FeatureHasher(
            inputCols=list(_chunk_features()), outputCol="features", numFeatures=512
        )
        estimator = LinearRegression(weightCol="count", solver="normal", regParam=0.002)
        return cls(
            _fit(hasher, estimator, training_data.withColumns(_chunk_features())),
            baseline_ms,
        )

    def predict(self, chunks: DataFrame) -> DataFrame:
        """Add `predicted_ms`, clamped to a finite, non-negative range."""
        if self.pipeline is None:
            return chunks.withColumn("predicted_ms", lit(self.baseline))
        clamped_ms = least(
            greatest(expm1("prediction"), lit(0.0)), lit(_MAX_DURATION_MS)
        )
        scored = self.pipeline.transform(chunks.withColumns(_chunk_features()))
        return scored.select(
            *chunks.columns, F.round(clamped_ms, 2).alias("predicted_ms")
        )

    def quality(self) -> dict[str, Column]:
        """Return aggregates over the `predict` output for the mean absolute log error of the model and its baseline."""
        actual = when(col("elapsed_ms") >= 0, log1p("elapsed_ms"))
        return {
            "timed": count(actual),
            "model_error": avg(F.abs(log1p("predicted_ms") - actual)),
            "baseline_error": avg(F.abs(log1p(lit(self.baseline)) - actual)),
        }


def _fit(
    hasher: Transformer, estimator: Estimator, training_data: DataFrame
) -> PipelineModel:
    model = estimator.fit(hasher.transform(training_data))
    # Clear the training summary: it references the session, which is not serialisable once it has observed a write.
    model._java_obj.setSummary(training_data.sparkSession._jvm.scala.Option.empty())
    return PipelineModel([hasher, model])


def _weighted_mean_label() -> Column:
    return F.sum(col("label") * col("count")) / F.sum("count")


def _error_terms() -> Column:
    backend = normalize_backend(col("backend"))
    categorical_features = {
        "backend": [backend],
        "type": ["error_type"],
        "backend type": [backend, "error_type"],
        "code": [backend, "error_code"],
        "state": ["sql_state"],
        "state class": [substring("sql_state", 1, 2)],
    }
    feature_terms = (
        lower(concat_ws(" ", lit(f"{name} is"), *parts))
        for name, parts in categorical_features.items()
    )
    return array_union(array(*feature_terms), tokenize_message(col("message")))


def _chunk_features() -> dict[str, Column]:
    log_size = log1p(greatest("chunk_rows", lit(0)))
    return {
        "_size": log_size,
        "_method": col("load_method"),
        "_method_at_size": concat_ws(" ", "load_method", floor(log_size)),
        # Hash the table under two feature names so that tables stay distinguishable after a single hash collision.
        "_table": col("target_table"),
        "_table_again": col("target_table"),
    }
