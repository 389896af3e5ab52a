"""Tests for ML models and approximate aggregations, validated against exact results or held-out accuracy."""

import zlib
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from fieldgauge.models import gap_clusters, incomplete_trials
from fieldgauge.operators import estimates
from fieldgauge.plans import call_log, changes, dashboards, models, scores
from fieldgauge.scoring.rules import TRIAL, Rule
from tests.builders import frame
from tests.comparing import assert_rows_equal, collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def sheet(spark, large_dir) -> pd.DataFrame:
    scores_pdf = scores.score_all_documents(spark, large_dir).toArrow().to_pandas()
    return scores_pdf.assign(
        missing=[
            frozenset(filter(None, text.split("|")))
            for text in scores_pdf.missing_fields
        ]
    )


@pytest.fixture(scope="module")
def log(large_dir) -> pd.DataFrame:
    log_pdf = pd.read_parquet(f"{large_dir}/change_log.parquet")
    return log_pdf.assign(day=log_pdf.create_date.dt.date)


def assert_quantile(values, estimate, q, tolerance):
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (q + tolerance) * len(values) + 1
    assert (values <= estimate).sum() >= (q - tolerance) * len(values) - 1


def compute_auc(labels, predictions):
    n_positives = labels.sum()
    return (
        (predictions.rank()[labels == 1].sum() - n_positives * (n_positives + 1) / 2)
        / n_positives
        / (labels == 0).sum()
    )


def test_greedy_fix_plan_matches_reference_implementation(spark, large_dir, sheet):
    expected = []
    for rule_name, rows in sheet.dropna(subset="score").groupby("rule_name"):
        missing_sets = list(rows.missing)
        for step in range(1, 6):
            missing_counts = Counter(
                field for fields in missing_sets for field in fields
            )
            only_missing_counts = Counter(
                min(fields) for fields in missing_sets if len(fields) == 1
            )
            best_field = min(
                (-only_missing_counts[field], -missing_counts[field], field)
                for field in missing_counts
            )[2]
            missing_sets = [fields - {best_field} for fields in missing_sets]
            expected.append(
                (
                    rule_name,
                    step,
                    best_field,
                    missing_counts[best_field],
                    only_missing_counts[best_field],
                    missing_sets.count(frozenset()),
                )
            )
    assert_rows_equal(dashboards.greedy_fix_plan(spark, large_dir), expected)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_learned_weights_match_closed_form_ridge_solution(spark, request, folder):
    folder = request.getfixturevalue(folder)
    responses_pdf = pd.DataFrame(
        collect_dicts(call_log.scorer_reply_parse(spark, folder))
    ).dropna(subset="missing_fields")
    fitted_pdf = pd.DataFrame(
        collect_dicts(models.learn_scorer_weights(spark, folder))
    ).set_index(["rule_name", "field"])
    n_fields = 0
    for rule_name, rows in responses_pdf.groupby("rule_name"):
        features = rows.missing_fields.str.get_dummies("|")
        points_lost = 100 - rows.score.astype(float)
        coefficients = np.linalg.solve(
            features.T @ features + 0.01 * np.eye(features.shape[1]),
            features.T @ points_lost,
        )
        rmse = np.sqrt(np.mean((points_lost - features @ coefficients) ** 2))
        for field, value in zip(features.columns, coefficients):
            assert tuple(fitted_pdf.loc[rule_name, field]) == pytest.approx(
                (features[field].sum(), len(rows), value, rmse)
            )
        n_fields += len(coefficients)
    assert len(fitted_pdf) == n_fields > 0


def test_forecast_beats_country_baseline_on_held_out_keys(
    spark, large_dir, sheet, tmp_path
):
    predictions = pd.DataFrame(
        collect_dicts(
            models.predict_incomplete_trials(spark, large_dir, output_dir=str(tmp_path))
        )
    )
    trials = sheet[sheet.rule_name == TRIAL].dropna(subset="score")
    assert sorted(zip(predictions.tpt_id_key, predictions.label)) == sorted(
        zip(trials.tpt_id_key, trials.score < 80)
    )
    assert list(predictions.split == "test") == [
        zlib.crc32(key.encode()) % 5 == 0 for key in predictions.tpt_id_key
    ]
    assert predictions.probability.between(0, 1).all()

    predictions["country"] = predictions.tpt_id_key.str[4:7]
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    baseline = test.country.map(train.groupby("country").label.mean()).fillna(
        train.label.mean()
    )
    [metrics] = collect_dicts(spark.read.parquet(str(tmp_path / "forecast_quality")))
    assert metrics["model_auc"] == pytest.approx(
        compute_auc(test.label, test.probability)
    )
    assert metrics["baseline_auc"] == pytest.approx(compute_auc(test.label, baseline))
    assert metrics["model_auc"] > metrics["baseline_auc"] + 0.03


def test_forecast_with_single_class_predicts_that_class(spark):
    low_scores_df = frame(
        spark,
        "tpt_id_key string, possible int, score double",
        [(f"K{n}", 1, 10.0) for n in range(20)],
    )
    forecast = incomplete_trials.forecast(
        low_scores_df, frame(spark, "tpt_id_key string, status_code string", [])
    )
    assert collect_tuples(forecast.predictions, "probability") == [(1.0,)] * 20


def test_clustering_converges_and_is_deterministic(
    spark, large_dir, sheet, tmp_path, configure
):
    members_df = models.cluster_gap_patterns(spark, large_dir, output_dir=str(tmp_path))
    members_pdf = (
        pd.DataFrame(collect_dicts(members_df)).set_index("tpt_id_key").sort_index()
    )
    trials = (
        sheet[(sheet.rule_name == TRIAL) & (sheet.missing_fields != "")]
        .set_index("tpt_id_key")
        .sort_index()
    )
    vectors = trials.missing_fields.str.get_dummies("|")
    assert list(members_pdf.index) == list(vectors.index) and list(
        members_pdf.n_missing
    ) == list(vectors.sum(axis=1))

    centroids = vectors.groupby(members_pdf.cluster).mean()
    distances = ((vectors.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(members_pdf)), centroids.index.get_indexer(members_pdf.cluster)
    ]
    assert 6 <= len(centroids) <= 8
    assert np.allclose(members_pdf.squared_distance, assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.98
    for cluster, n_keys, field, share in collect_tuples(
        spark.read.parquet(str(tmp_path / "cluster_profiles"))
    ):
        assert (n_keys, share) == pytest.approx(
            ((members_pdf.cluster == cluster).sum(), centroids.loc[cluster, field])
        )

    configure({"spark.sql.shuffle.partitions": "3"})
    assert collect_tuples(
        models.cluster_gap_patterns(spark, large_dir)
    ) == collect_tuples(members_df)


@pytest.mark.parametrize("n_patterns", [3, 8, 9])
def test_one_cluster_per_pattern_up_to_cluster_limit(spark, n_patterns):
    fields = [f"f{n}" for n in range(n_patterns)]
    rows = [
        (f"{field}-{n}", "R", [field])
        for field in fields
        for n in range(500 if field == "f0" else 1)
    ]
    gaps_df = frame(
        spark, "tpt_id_key string, rule_name string, missing array<string>", rows
    )
    members_df = gap_clusters.cluster(
        gaps_df, Rule.from_path_weights("R", "v", "r", dict.fromkeys(fields, 1))
    ).members
    assert len(set(collect_tuples(members_df, "cluster"))) == min(n_patterns, 8)


def test_approx_distinct_keys_per_day_week_and_range(spark, large_dir, log, tmp_path):
    valid_pdf = log.dropna(subset=["tpt_id_key", "create_date"])

    def expected_count(start, end):
        return pytest.approx(
            valid_pdf[valid_pdf.day.between(start, end)].tpt_id_key.nunique(),
            rel=0.05,
            abs=2,
        )

    daily_counts = collect_tuples(
        changes.approx_changed_keys(spark, large_dir, str(tmp_path))
    )
    assert daily_counts == [
        (
            day,
            len(rows),
            expected_count(day, day),
            expected_count(day - timedelta(days=6), day),
        )
        for day, rows in valid_pdf.groupby("day")
    ]
    date_range = date(2024, 1, 3), date(2024, 1, 20)
    sketches_df = spark.read.parquet(str(tmp_path / "daily_key_sketches"))
    assert collect_tuples(
        estimates.estimate_keys_between(sketches_df, *date_range)
    ) == [(expected_count(*date_range),)]


def test_finds_hot_keys_when_cardinality_far_exceeds_counters(spark):
    key_expr = "CASE WHEN id % 1000 < 5 THEN 'hot' WHEN id % 1000 < 9 AND id > 999 THEN 'warm' ELSE string(id) END"
    [(hot_key, estimate, total)] = collect_tuples(
        estimates.find_hot_keys(
            spark.range(400_000).selectExpr(f"{key_expr} AS tpt_id_key")
        )
    )
    assert (hot_key, total) == ("hot", 400_000) and abs(estimate - 2_000) <= 400


def test_finds_hot_keys_in_change_log(spark, large_dir, log):
    counts = log.tpt_id_key.value_counts()
    shares = counts / counts.sum()
    hot_keys = collect_tuples(changes.approx_hot_keys(spark, large_dir))
    assert (
        set(shares.index[shares >= 0.005])
        <= {key for key, *_ in hot_keys}
        <= set(shares.index[shares >= 0.004])
    )
    assert all(
        total == counts.sum() and abs(n - counts[key]) <= total / 1000
        for key, n, total in hot_keys
    )


def test_approx_arrival_delays(spark, large_dir, log):
    delays = (
        (log.arrived_at - log.create_date) // pd.Timedelta(microseconds=1) / 1e6
    ).groupby(log.day)
    daily_stats = collect_tuples(changes.approx_arrival_delays(spark, large_dir))
    assert [row[:3] for row in daily_stats] == [
        (day, len(values), (values > 41_400).sum()) for day, values in delays
    ]
    for day, _, _, *quantiles in daily_stats:
        for estimate, q in zip(quantiles, (0.5, 0.95, 0.99)):
            assert_quantile(delays.get_group(day), estimate, q, 0.002)


def test_approx_score_quantiles(spark, large_dir, sheet):
    scored_pdf = sheet.dropna(subset="score")
    groups = scored_pdf.score.groupby(
        [scored_pdf.rule_name, scored_pdf.tpt_id_key.str[0]]
    )
    rows = collect_tuples(dashboards.approx_score_quantiles(spark, large_dir))
    assert [row[:3] for row in rows] == [
        (*group, len(values)) for group, values in groups
    ]
    for rule_name, indication, _, *quantiles in rows:
        for estimate, q in zip(quantiles, (0.1, 0.5, 0.9)):
            assert_quantile(
                groups.get_group((rule_name, indication)), estimate, q, 0.01
            )


def test_sampled_mean_is_within_tolerance_and_full_sample_is_exact(
    spark, large_dir, sheet
):
    exact_stats = [
        (rule_name, len(rows), rows.score.mean())
        for rule_name, rows in sheet.groupby("rule_name")
    ]
    sampled_stats = collect_tuples(dashboards.sampled_completeness(spark, large_dir))
    assert sampled_stats == [
        (rule_name, n, 1000, pytest.approx(mean, abs=3))
        for rule_name, n, mean in exact_stats
    ]
    assert_rows_equal(dashboards.sampled_completeness(spark, large_dir), sampled_stats)
    full_sample_df = dashboards.sampled_completeness(
        spark, large_dir, sample_size=len(sheet)
    )
    assert_rows_equal(
        full_sample_df, [(rule_name, n, n, mean) for rule_name, n, mean in exact_stats]
    )
