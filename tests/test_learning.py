"""Tests for the ML models: exact checks of their inputs, and held-out quality against baselines."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from tallywing.jobs.classify import classify_names
from tallywing.learning import evaluation, features
from tallywing.learning.audit import audit_categories
from tallywing.learning.classifier import (
    PARAM_GRID,
    CategoryModel,
    ExampleSplits,
    Hyperparameters,
)
from tallywing.learning.communities import NUM_COMMUNITIES, zip_community_clusters
from tallywing.learning.evaluation import (
    category_model_metrics,
    category_model_search,
    cross_validate_by_name,
)
from tallywing.learning.features import (
    CATEGORIES,
    NAMES,
    filter_eligible,
    featurize,
    hashed_name_features,
    split_name,
    assign_splits,
    train_test_split,
)
from tallywing.learning.presence import (
    FORECAST_START_DATE,
    forecast_presence,
    species_presence_model,
)
from tallywing.parameters import ArgumentError
from tallywing.sources.tables import IDENTIFIER, read_observations, table_path
from tallywing.streaming.arrivals import stream_category_scoring
from tests import brute_force
from tests.support import assert_same_rows, frame, records, read_table_rows

ROW_COLUMNS = (IDENTIFIER, *NAMES, "category")


def filter_trainable_rows(rows):
    return [row for row in rows if row["category"] in CATEGORIES]


def names_of(row):
    return tuple(row[name] for name in NAMES)


def is_within_sampling_error(count, total, probability):
    return (
        abs(count - total * probability)
        <= 4 * math.sqrt(total * probability * (1 - probability)) + 1
    )


def accuracy(rows):
    return fmean(row["predicted_category"] == row["category"] for row in rows)


def compute_majority_baseline_accuracy(train_rows, test_rows):
    """Return the accuracy of predicting the most frequent training category for each name pair."""
    overall_counts = Counter(row["category"] for row in train_rows)
    counts_by_names = defaultdict(Counter)
    for row in train_rows:
        counts_by_names[names_of(row)][row["category"]] += 1
    predictions = (
        counts_by_names.get(names_of(row), overall_counts).most_common(1)[0][0]
        for row in test_rows
    )
    return fmean(
        prediction == row["category"] for prediction, row in zip(predictions, test_rows)
    )


def test_features_are_hashed_token_counts_of_both_names(spark, data_dir, sightings):
    vectors = {}
    for names in set(map(names_of, sightings)):
        counts = Counter(
            1024 * name_index + brute_force.murmur3(token.encode()) % 1024
            for name_index, name in enumerate(names)
            for token in brute_force.tokens(name)
        )
        vectors[names] = sorted(counts), [counts[index] for index in sorted(counts)]
    expected = [
        (r[IDENTIFIER], r["category"], *vectors[names_of(r)])
        for r in filter_trainable_rows(sightings)
    ]
    assert_same_rows(hashed_name_features(spark, data_dir).collect(), expected)


def test_split_has_expected_proportions_and_depends_only_on_identifier(
    spark, data_dir, sightings
):
    rows = records(train_test_split(spark, data_dir))
    assert len(rows) == len(filter_trainable_rows(sightings))
    assignments = sorted({(row[IDENTIFIER], row["split_name"]) for row in rows})
    assert len(assignments) == len(dict(assignments))
    for subset in (assignments, assignments[: len(assignments) // 2]):
        split_sizes = Counter(name for _, name in subset)
        for name, fraction in {"fit": 0.64, "validation": 0.16, "test": 0.2}.items():
            assert is_within_sampling_error(split_sizes[name], len(subset), fraction)
    sampled_df = (
        filter_eligible(read_observations(spark, data_dir)).sample(0.3).repartition(5)
    )
    assert set(
        map(tuple, sampled_df.select(IDENTIFIER, split_name()).collect())
    ) <= set(assignments)


def test_weighted_examples_converge_to_unweighted_model(spark, odd_dir):
    features_df = featurize(filter_eligible(read_observations(spark, odd_dir)))
    labelled_df = (
        StringIndexer(inputCol="category", outputCol="label")
        .fit(features_df)
        .transform(features_df)
    )
    unweighted_model = LogisticRegression(regParam=0.01, maxIter=100).fit(labelled_df)
    examples = ExampleSplits(read_observations(spark, odd_dir), F.lit("all"))
    weighted_model = examples.fit(Hyperparameters(0.01, 100), "all").pipeline.stages[-2]
    coefficients = [
        model.coefficientMatrix.toArray()
        for model in (unweighted_model, weighted_model)
    ]
    np.testing.assert_allclose(*coefficients, atol=0.01)


def test_held_out_accuracy_is_comparable_to_majority_baseline(
    spark, sample_dir, tmp_path
):
    result = classify_names(
        spark, table_path(sample_dir, "observations"), str(tmp_path / "model")
    )
    rows = records(result.rows)
    stored_rows = filter_trainable_rows(read_table_rows(sample_dir, "observations"))
    assert_same_rows(
        *(
            [[row[name] for name in ROW_COLUMNS] for row in dataset]
            for dataset in (rows, stored_rows)
        )
    )
    train_rows, test_rows = (
        [row for row in rows if row["held_out"] is held_out]
        for held_out in (False, True)
    )
    assert is_within_sampling_error(len(test_rows), len(rows), 0.2)
    assert {row["predicted_category"] for row in train_rows} == {None}
    assert (
        accuracy(test_rows)
        >= compute_majority_baseline_accuracy(train_rows, test_rows) - 0.03
    )
    assert result.details["accuracy"] == pytest.approx(accuracy(test_rows))
    assert (result.details["reg_param"], result.details["max_iter"]) in PARAM_GRID

    mixed_case_df = result.rows.where("held_out").withColumnRenamed(
        "predicted_category", "before"
    )
    mixed_case_df = mixed_case_df.withColumn(
        "common_name", F.translate("common_name", "aeiou", "AEIOU")
    )
    model = CategoryModel.load(str(tmp_path / "model"))
    assert (
        model.score(mixed_case_df).where("NOT before <=> predicted_category").count()
        == 0
    )
    with pytest.raises(ArgumentError, match="other than a model"):
        model.save(str(tmp_path))


def test_single_category_store_predicts_that_category(spark, tmp_path):
    rows = [
        {IDENTIFIER: str(n), "category": "form", "common_name": f"w{n % 3}"}
        for n in range(50)
    ]
    frame(spark, "observations", rows).write.parquet(str(tmp_path / "store"))
    predictions = (
        classify_names(spark, str(tmp_path / "store")).rows.where("held_out").collect()
    )
    assert {row.predicted_category for row in predictions} == {"form"}


def test_holdout_fraction_is_preserved_with_many_duplicates(spark, odd_dir, tmp_path):
    stored_rows = filter_trainable_rows(read_table_rows(odd_dir, "observations"))
    stored_rows += stored_rows[:1] * (len(stored_rows) // 2)
    frame(spark, "observations", stored_rows).coalesce(1).write.parquet(
        str(tmp_path / "store")
    )
    result = classify_names(spark, str(tmp_path / "store"))
    test_rows = records(result.rows.where("held_out"))
    assert is_within_sampling_error(len(test_rows), len(stored_rows), 0.2)
    assert result.details["accuracy"] == pytest.approx(accuracy(test_rows))


def test_split_is_stable_under_duplicates_and_repartitioning(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(features, "_COPIES_PER_PIECE", 300)
    stored_rows = filter_trainable_rows(read_table_rows(odd_dir, "observations"))

    def count_assignments(rows, num_partitions):
        return Counter(
            assign_splits(
                frame(spark, "observations", rows).repartition(num_partitions)
            ).collect()
        )

    baseline = count_assignments(stored_rows, 1)
    skewed = count_assignments(stored_rows + stored_rows[:1] * 2000, 1)
    assert (
        baseline
        <= skewed
        == count_assignments(stored_rows[:1] * 2000 + stored_rows[::-1], 3)
    )
    assert (baseline.total(), skewed.total()) == (
        len(stored_rows),
        len(stored_rows) + 2000,
    )
    reported_splits = {
        (row[0], row[-1]) for row in train_test_split(spark, odd_dir).collect()
    }
    assert reported_splits <= {(row[0], row[-1]) for row in baseline}


def test_audit_flags_suspect_labels_and_saves_standard_pipeline_model(
    spark, sample_dir, tmp_path
):
    result = audit_categories(read_observations(spark, sample_dir), str(tmp_path))
    stored_rows = filter_trainable_rows(read_table_rows(sample_dir, "observations"))
    audit_by_key = {
        (names_of(row), row["category"]): row for row in records(result.rows)
    }
    counts = Counter((names_of(row), row["category"]) for row in stored_rows)
    assert {key: row["row_count"] for key, row in audit_by_key.items()} == counts
    rows = [row | audit_by_key[names_of(row), row["category"]] for row in stored_rows]
    assert (
        accuracy(rows)
        >= compute_majority_baseline_accuracy(stored_rows, stored_rows) - 0.03
    )
    counts_by_names = Counter(map(names_of, stored_rows))
    errors = (
        r["stored_probability"] - r["row_count"] / counts_by_names[names_of(r)]
        for r in rows
    )
    assert fmean(map(abs, errors)) <= 0.05 and len(result.details["training_rows"]) == 5

    suspects_df = spark.read.parquet(str(tmp_path / "suspects"))
    flagged_rows = [
        [row[name] for name in suspects_df.columns] for row in rows if row["is_suspect"]
    ]
    assert_same_rows(suspects_df.collect(), flagged_rows)
    names_df = spark.createDataFrame(
        [(None, None), ("", ""), ("MALLARD", None)], list(NAMES)
    )
    null_row, empty_row, mallard_row = (
        PipelineModel.load(str(tmp_path / "model")).transform(names_df).collect()
    )
    assert (
        null_row.probability == empty_row.probability
        and mallard_row.predicted_category == "species"
    )


def test_best_hyperparameters_are_comparable_to_majority_baseline(spark, sample_dir):
    splits = brute_force.group_rows(
        records(assign_splits(read_observations(spark, sample_dir))), "part"
    )
    best = category_model_search(spark, sample_dir).where("is_best").first()
    assert (
        best.accuracy
        >= compute_majority_baseline_accuracy(splits["fit"], splits["validation"])
        - 0.03
    )


def test_predictions_for_unseen_names_match_converged_model(
    spark, small_dir, monkeypatch
):
    observations_df = read_observations(spark, small_dir)
    rows = set(cross_validate_by_name(observations_df).collect())
    monkeypatch.setattr(
        evaluation, "_FOLD_SETTING", Hyperparameters(reg_param=0.01, max_iter=300)
    )
    assert len(
        rows & set(cross_validate_by_name(observations_df).collect())
    ) >= 0.95 * len(rows)


def test_grid_search_covers_param_grid_and_marks_one_best_model(spark, odd_dir):
    rows = category_model_search(spark, odd_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(PARAM_GRID)
    (best,) = (row for row in rows if row.is_best)
    assert best.accuracy == max(row.accuracy for row in rows)
    assert best.eligible_rows == len(
        filter_trainable_rows(read_table_rows(odd_dir, "observations"))
    )
    assert is_within_sampling_error(best.fit_rows, best.eligible_rows, 0.64)
    assert is_within_sampling_error(best.validation_rows, best.eligible_rows, 0.16)


def test_metrics_match_spark_multiclass_evaluator(spark, odd_dir):
    confusion_matrix_df = category_model_metrics(spark, odd_dir)
    index_columns = {
        column: F.array_position(F.lit(list(CATEGORIES)), F.col(source)) * 1.0
        for column, source in (
            ("label", "category"),
            ("prediction", "predicted_category"),
        )
    }
    evaluator = MulticlassClassificationEvaluator(weightCol="row_count")
    nonzero_cells_df = confusion_matrix_df.where("row_count > 0").withColumns(
        index_columns
    )
    metrics = ("accuracy", "weightedPrecision", "weightedRecall")
    expected = [
        evaluator.setMetricName(metric).evaluate(nonzero_cells_df) for metric in metrics
    ]
    assert [row[3:] for row in confusion_matrix_df.collect()] == [
        pytest.approx(expected)
    ] * 16


def test_cross_validation_does_not_leak_held_out_fold_labels(spark, small_dir):
    observations_df = read_observations(spark, small_dir)
    rows = records(cross_validate_by_name(observations_df))
    assert (
        sum(row["row_count"] for row in rows)
        == filter_eligible(observations_df).count()
    )
    folds = {
        ((row["common_name"] or "").lower().strip(" "), row["fold"]) for row in rows
    }
    assert len(folds) == len(dict(folds))
    assert all(
        0.1 <= n / len(folds) <= 0.3 for n in Counter(dict(folds).values()).values()
    )

    def get_first_fold_predictions(predictions):
        return {
            (names_of(r), r["predicted_category"])
            for r in predictions
            if r["fold"] == 1
        }

    in_first_fold = F.col("common_name").isin(
        [names[0] for names, _ in get_first_fold_predictions(rows)]
    )
    label = F.when(in_first_fold, "slash").otherwise(F.col("category"))
    relabelled_df = cross_validate_by_name(
        filter_eligible(observations_df).withColumn("category", label)
    )
    assert get_first_fold_predictions(
        records(relabelled_df)
    ) == get_first_fold_predictions(rows)


def test_stream_scores_all_rows_with_accuracy_comparable_to_baseline(spark, sample_dir):
    rows = records(stream_category_scoring(spark, sample_dir))
    raw_rows = read_table_rows(sample_dir, "raw_observations")
    assert_same_rows(
        *(
            [[row[name] for name in ROW_COLUMNS] for row in dataset]
            for dataset in (rows, raw_rows)
        )
    )
    assert all(
        r["predicted_category"] in CATEGORIES and 0.25 <= r["confidence"] <= 1
        for r in rows
    )
    train_rows = filter_trainable_rows(read_table_rows(sample_dir, "observations"))
    test_rows = filter_trainable_rows(rows)
    assert (
        accuracy(test_rows)
        >= compute_majority_baseline_accuracy(train_rows, test_rows) - 0.03
    )


def distances_to_centroids(profiles, labels):
    centroids = [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
    return np.stack(
        [np.linalg.norm(profiles - centroid, axis=1) for centroid in centroids], axis=1
    )


def k_means_cost(profiles, k, rng):
    labels = rng.integers(k, size=len(profiles))
    for _ in range(30):
        labels = (distances := distances_to_centroids(profiles, labels)).argmin(axis=1)
    return (distances.min(axis=1) ** 2).sum()


def test_community_clustering_cost_is_comparable_to_reference_k_means(
    spark, data_dir, sightings
):
    groups = brute_force.group_rows(sightings, "zipcode", "common_name")
    bird_counts = {
        key: total
        for key, rows in groups.items()
        if (total := brute_force.birds(rows)) > 0
    }
    zipcodes, names = (sorted(set(values)) for values in zip(*bird_counts))
    counts = np.array(
        [
            [bird_counts.get((zipcode, name), 0) for name in names]
            for zipcode in zipcodes
        ]
    )
    profiles = np.sqrt(counts / counts.sum(axis=1, keepdims=True))

    rows = sorted(zip_community_clusters(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(zip(zipcodes, counts.sum(axis=1)))
    cluster_ids, labels = np.unique(
        [row.community for row in rows], return_inverse=True
    )
    assert len(cluster_ids) == min(NUM_COMMUNITIES, len(np.unique(profiles, axis=0)))
    distances = distances_to_centroids(profiles, labels)
    assigned_distances = distances[np.arange(len(rows)), labels]
    np.testing.assert_allclose(
        [row.centre_distance for row in rows], assigned_distances, atol=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.98

    reference_costs = (
        k_means_cost(profiles, len(cluster_ids), np.random.default_rng(seed))
        for seed in range(10)
    )
    assert (assigned_distances**2).sum() <= 1.1 * min(reference_costs) + 1e-9


def test_presence_model_outperforms_monthly_rate_baseline(spark, sample_dir):
    valid_rows = filter(
        brute_force.is_valid, read_table_rows(sample_dir, "observations")
    )
    test_labels = {}
    train_labels_by_month = defaultdict(list)
    for visit, rows in brute_force.group_rows(
        valid_rows, "x", "y", "observation_date"
    ).items():
        is_present = any(row["common_name"] == "Mallard" for row in rows)
        if visit[2] < FORECAST_START_DATE:
            train_labels_by_month[visit[2].month].append(is_present)
        else:
            test_labels[visit] = is_present
    rows = species_presence_model(spark, sample_dir).collect()
    assert {row[:3]: row.is_present for row in rows} == test_labels and len(
        rows
    ) == len(test_labels)
    monthly_rates = {
        month: fmean(labels) for month, labels in train_labels_by_month.items()
    }
    baseline_brier_score = fmean(
        (monthly_rates[row.observation_date.month] - row.is_present) ** 2
        for row in rows
    )
    assert (
        fmean((row.probability - row.is_present) ** 2 for row in rows)
        <= 0.97 * baseline_brier_score
    )


def test_forecast_period_labels_do_not_leak_into_presence_model(spark, odd_dir):
    observations_df = read_observations(spark, odd_dir)
    in_forecast_period = F.col("observation_date") >= FORECAST_START_DATE
    modified_name = F.when(in_forecast_period, "Mallard").otherwise(
        F.col("common_name")
    )
    forecasts = [
        forecast_presence(df, "Mallard", FORECAST_START_DATE)
        .drop("is_present")
        .collect()
        for df in (
            observations_df,
            observations_df.withColumn("common_name", modified_name),
        )
    ]
    assert_same_rows(*forecasts)
    assert forecasts[0] and all(0 < row.probability < 1 for row in forecasts[0])
