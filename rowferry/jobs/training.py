"""Train a model on historical data and evaluate it on a later holdout set."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from rowferry.operators.learning import DurationModel, RecoveryModel
from rowferry.reporting import log
from rowferry.session import run_concurrently
from rowferry.storage import Folder
from rowferry.workspace import temporary_steps


def train_and_score(
    model_cls: type[RecoveryModel | DurationModel],
    train_df: DataFrame,
    test_df: DataFrame,
    path: str,
    id_columns: Sequence[str],
) -> DataFrame:
    """Fit a model on `train_df`, and return its predictions for `test_df` along with the `id_columns`.

    All other input columns are dropped because messages may contain secrets. The model is saved to the new folder
    `path`, alongside `quality.json`, which holds its evaluation metrics on `test_df`.
    """
    spark = train_df.sparkSession
    observation = Observation()
    with temporary_steps(spark) as persist_result:
        model = model_cls.fit(train_df)
        metric_cols = (
            metric.alias(name)
            for name, metric in {"rows": count("*"), **model.quality()}.items()
        )
        predictions_df = (
            model.predict(test_df)
            .observe(observation, *metric_cols)
            .drop(*set(test_df.columns) - set(id_columns))
        )
        _, scored_df = run_concurrently(
            spark,
            lambda: model.save(spark, path),
            lambda: persist_result(predictions_df),
        )
    metrics = observation.get
    Folder(spark, path).write_text("quality.json", json.dumps(metrics))
    log.info("%s saved to %s: %s", model_cls.__name__, path, metrics)
    return scored_df
