"""Predict low-scoring trials from key and catalog features alone, to prioritise them for follow-up."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from fieldgauge.frames import create_literal_df
from fieldgauge.functions import keys
from fieldgauge.functions.keys import KEY
from fieldgauge.session import checkpoint, run_concurrently
from fieldgauge.skew import salted_join

FEATURES = ("country", "key_year", "trial_type", "status_code")


class Forecast(NamedTuple):
    """Per-key ``predictions`` and a single-row ``quality`` DataFrame with the model and baseline test AUC."""

    predictions: DataFrame
    quality: DataFrame


def forecast(
    scores: DataFrame, statuses: DataFrame, pass_threshold: float = 80
) -> Forecast:
    """Fit a logistic regression on an 80% training split and return predictions for all keys.

    The train/test split uses each key's CRC-32, so it stays stable as the data grows. The baseline is
    the training-set rate of low scores in the key's country.
    """
    trials = checkpoint(
        scores.filter("possible > 0")
        .join(statuses, KEY, "left")
        .select(
            KEY,
            expr(f"IF(crc32({KEY}) % 5 = 0, 'test', 'train') AS split"),
            (col("score") < pass_threshold).cast("int").alias("label"),
            keys.country().alias("country"),
            keys.year_digits().alias("key_year"),
            keys.trial_type().alias("trial_type"),
            expr("ifnull(status_code, '') AS status_code"),
        )
    )
    examples = checkpoint(
        trials.groupBy(*FEATURES, "split", "label").agg(count("*").alias("n"))
    )
    counts = Counter(
        {
            (split, label): n
            for split, label, n in examples.groupBy("split", "label").sum("n").collect()
        }
    )
    n_train, n_test = (
        counts[split, 0] + counts[split, 1] for split in ("train", "test")
    )
    base_rate = counts["train", 1] / n_train if n_train else 0.5
    if counts["train", 0] and counts["train", 1]:
        examples = _with_predicted_probability(examples, n_train)
    else:
        examples = examples.withColumn("probability", lit(base_rate))
    examples = checkpoint(_with_baseline(examples, base_rate))

    model_auc = baseline_auc = None
    if counts["test", 0] and counts["test", 1]:
        test_df = examples.filter("split = 'test'")
        model_auc, baseline_auc = run_concurrently(
            scores.sparkSession,
            lambda: _compute_auc(test_df, "probability"),
            lambda: _compute_auc(test_df, "baseline"),
        )
    metrics = create_literal_df(
        scores.sparkSession,
        [
            {
                "n_train": n_train,
                "n_test": n_test,
                "model_auc": model_auc,
                "baseline_auc": baseline_auc,
            }
        ],
        "n_train bigint, n_test bigint, model_auc double, baseline_auc double",
    )
    predictions = salted_join(
        trials, examples, [*FEATURES, "split", "label"], spread_by=KEY
    )
    return Forecast(predictions.select(KEY, "split", "label", "probability"), metrics)


def _with_predicted_probability(examples: DataFrame, n_train: int) -> DataFrame:
    """Fit on the training split and add ``probability`` to every example.

    The L2 penalty equals a standard normal prior on each coefficient, which stabilises estimates for rare countries.
    """
    features_df = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=1 << 14
    ).transform(examples)
    estimator = LogisticRegression(
        weightCol="n", regParam=1 / n_train, standardization=False, tol=1e-4
    )
    predictions = estimator.fit(features_df.filter("split = 'train'")).transform(
        features_df
    )
    return predictions.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def _with_baseline(examples: DataFrame, base_rate: float) -> DataFrame:
    country_rates = (
        examples.filter("split = 'train'")
        .groupBy("country")
        .agg(expr("sum(n * label) / sum(n) AS baseline"))
    )
    return examples.join(country_rates, "country", "left").fillna(
        {"baseline": base_rate}
    )


def _compute_auc(test_df: DataFrame, prediction_col: str) -> float:
    return BinaryClassificationEvaluator(
        rawPredictionCol=prediction_col, weightCol="n", numBins=0
    ).evaluate(test_df)
