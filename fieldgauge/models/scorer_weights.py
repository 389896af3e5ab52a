"""Estimate an external scorer's unknown field weights from its responses using ridge regression."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, var_pop

from fieldgauge.operators.gap_patterns import label_set_counts
from fieldgauge.session import checkpoint
from fieldgauge.skew import salted_join

# At this many fields, the normal equations take 200 MB of memory.
MAX_FIELDS = 5000


def fit_field_weights(responses: DataFrame, l2_penalty: float = 0.01) -> DataFrame:
    """Return, per rule and field, the ``points`` deducted from 100 when it is missing, and the rule's ``rmse``.

    Spark aggregates the normal equations. Their size depends on a rule's field count rather than the number
    of responses, so a single task solves them exactly. Raises ``ValueError`` if a rule's responses contain more
    than ``MAX_FIELDS`` distinct fields.
    """
    examples = checkpoint(
        responses.filter("ok AND missing_fields IS NOT NULL")
        .selectExpr(
            "rule_name", "missing_fields AS labels", "double(100 - score) AS lost"
        )
        .groupBy("rule_name", "labels")
        .agg(
            F.count("*").alias("n"),
            avg("lost").alias("mean_lost"),
            var_pop("lost").alias("spread"),
        )
    )
    by_field = examples.selectExpr("*", "explode(labels) AS field").groupBy(
        "rule_name", "field"
    )
    field_totals = checkpoint(
        by_field.agg(expr("sum(n) AS n_missing"), expr("sum(n * mean_lost) AS lost"))
    )
    if (
        oversized_rule := field_totals.groupBy("rule_name")
        .count()
        .filter(col("count") > MAX_FIELDS)
        .first()
    ):
        raise ValueError(
            f"the replies for {oversized_rule['rule_name']} name {oversized_rule['count']} fields, over {MAX_FIELDS}"
        )
    pair_counts = label_set_counts(examples, 2).filter("size(labels) = 2")

    def solve_ridge(totals: pa.Table, pairs: pa.Table) -> pa.Table:
        field_index = {
            field: index for index, field in enumerate(totals["field"].to_pylist())
        }
        gram = np.diag(totals["n_missing"].to_numpy() + l2_penalty)
        for (first, second), count in zip(
            pairs["labels"].to_pylist(), pairs["n"].to_pylist()
        ):
            gram[field_index[first], field_index[second]] = gram[
                field_index[second], field_index[first]
            ] = count
        return totals.drop_columns("lost").append_column(
            "points", [np.linalg.solve(gram, totals["lost"].to_numpy())]
        )

    weights = checkpoint(
        field_totals.groupBy("rule_name")
        .cogroup(pair_counts.groupBy("rule_name"))
        .applyInArrow(
            solve_ridge,
            "rule_name string, field string, n_missing bigint, points double",
        )
    )
    weight_maps = weights.groupBy("rule_name").agg(
        expr("map_from_entries(collect_list(struct(field, points))) AS price")
    )
    residual_sql = (
        "mean_lost - aggregate(labels, 0D, (total, label) -> total + price[label])"
    )
    metrics = (
        salted_join(examples, weight_maps, "rule_name", spread_by="labels")
        .groupBy("rule_name")
        .agg(
            expr("sum(n) AS n_examples"),
            expr(f"sqrt(sum(n * (spread + pow({residual_sql}, 2))) / sum(n)) AS rmse"),
        )
    )
    return weights.join(metrics, "rule_name").select(
        "rule_name", "field", "n_missing", "n_examples", "points", "rmse"
    )
