"""Test the ML models, evaluating predictions on held-out rows."""

import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from starforge.plans import estimates
from starforge.workspace import run_concurrently
from tests.awkward_tables import write_tables
from tests.support import assert_same_rows, require_data_dir, to_sorted_tuples

AREA_BY_PROPERTY_TYPE = {"Condo": 700, "House": 2000, "Estate": 6000}
SUPERVISED_JOBS = [
    estimates.predict_sale_price,
    estimates.impute_square_footage,
    estimates.classify_property_type,
]
NUMERIC_COLUMNS = ["square_footage", "lot_size", "year_built", "bedrooms"]


def generate_housing_tables(
    spoil_test_rows: bool = False, only_test_rows: bool = False
) -> dict[str, list[dict]]:
    """Generate synthetic homes whose area depends on type, and price on area and location."""
    rng, records, facts = random.Random(0), [], []
    for index in range(600):
        property_type = rng.choice(list(AREA_BY_PROPERTY_TYPE))
        location_id = rng.randint(1, 5)
        area = round(AREA_BY_PROPERTY_TYPE[property_type] * rng.uniform(0.9, 1.1))
        price = 1 if index % 49 == 0 else area * 100 * location_id
        is_test = only_test_rows or index % 5 == 0
        is_corrupted = is_test and spoil_test_rows
        date_offset = timedelta(days=0 if is_test else -1 - index)
        records.append(
            {
                "record_seq": index,
                "fetched_at": estimates.FETCHED_CUTOFF + date_offset,
                "property_type": property_type,
                "square_footage": float("nan") if index % 31 == 0 else area,
                "lot_size": rng.choice([None, 0, 5000, float("inf")]),
                "spoiled": is_corrupted,
            }
        )
        facts.append(
            {
                "id": str(index),
                "location_id": None if index % 37 == 0 else location_id,
                "square_footage": Decimal(0 if index % 31 == 0 else area),
                "last_sale_date": date(2023, 1, 1) + date_offset,
                "last_sale_price": Decimal(7 if is_corrupted else price),
            }
        )
    locations = [
        {"location_id": key, "state": "QX", "zip_code": f"{key}000"}
        for key in range(1, 6)
    ]
    return {
        "property_records": records,
        "stored_fact": facts,
        "stored_location": locations,
    }


def compute_relative_error(result: pd.DataFrame) -> float:
    """Return the test error relative to a baseline that predicts the training median or mode."""
    result = result.set_axis(["key", "split", "known", "predicted"], axis="columns")
    train = result[result.split == "train"]
    test = result[result.split == "test"]
    assert result.predicted.notna().all()
    if result.known.dtype == object:
        return (test.predicted != test.known).mean() / (
            test.known != train.known.mode()[0]
        ).mean()
    baseline_error = (train.known.median() / test.known - 1).abs().median()
    return (test.predicted / test.known - 1).abs().median() / baseline_error


@pytest.mark.parametrize(("job", "limit"), list(zip(SUPERVISED_JOBS, [0.8, 0.6, 0.8])))
def test_models_beat_baseline_on_sample_data(spark, job, limit):
    assert (
        compute_relative_error(job(spark, require_data_dir("sf0.01")).toPandas())
        < limit
    )


@pytest.mark.parametrize(
    ("job", "spoiled_values"),
    list(
        zip(SUPERVISED_JOBS, [{}, {"square_footage": 7.0}, {"property_type": "Castle"}])
    ),
)
def test_models_learn_synthetic_signal_without_test_label_leakage(
    spark, huge, tmp_path, job, spoiled_values
):
    corrupted_tables = generate_housing_tables(spoil_test_rows=True)
    for record in corrupted_tables["property_records"]:
        record.update(spoiled_values if record["spoiled"] else {})
    runs = [
        (spark, write_tables(tmp_path / "true", generate_housing_tables())),
        (huge, write_tables(tmp_path / "spoiled", corrupted_tables)),
    ]
    clean_df, corrupted_df = run_concurrently(spark, lambda run: job(*run), runs)
    assert compute_relative_error(clean_df.toPandas()) < 0.25
    key_col, *_, prediction_col = clean_df.columns
    pd.testing.assert_frame_equal(
        *(
            df.select(key_col, prediction_col).orderBy(key_col).toPandas()
            for df in (clean_df, corrupted_df)
        )
    )


@pytest.mark.parametrize("job", SUPERVISED_JOBS)
def test_empty_training_set_keeps_all_rows_with_null_predictions(spark, tmp_path, job):
    result = to_sorted_tuples(
        job(spark, write_tables(tmp_path, generate_housing_tables(only_test_rows=True)))
    )
    assert len(result) == 600 and {row[-1] for row in result} == {None}


@pytest.mark.parametrize("job", SUPERVISED_JOBS[:2])
def test_estimates_are_finite_and_positive_on_edge_cases(spark, awkward_dir, job):
    assert all(
        0 < row[-1] < float("inf") for row in to_sorted_tuples(job(spark, awkward_dir))
    )


@pytest.mark.parametrize("tables", ["samples", "edge_cases"])
def test_segments_are_compact_converged_and_numbered_by_size(
    spark, awkward_dir, tables
):
    data_dir = awkward_dir if tables == "edge_cases" else require_data_dir("sf0.01")
    result = estimates.segment_properties(spark, data_dir).toPandas().set_index("id")
    facts = (
        pd.read_parquet(f"{data_dir}/stored_fact.parquet")
        .set_index("id")[NUMERIC_COLUMNS]
        .astype(float)
    )
    points = facts[(facts > 0).all(axis="columns")].copy()
    points[NUMERIC_COLUMNS[:2]] = np.log(points[NUMERIC_COLUMNS[:2]])
    points = (points - points.mean()) / points.std(ddof=0)
    segments = result.segment[points.index].astype(int)
    centroids = points.groupby(segments).mean()
    sq_distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), segments - 1]

    assert len(result) == len(facts) and result.distance.count() == len(points)
    assert set(result.index[result.is_complete]) == set(points.index)
    assert list(centroids.index) == list(range(1, 9))
    assert segments.value_counts().sort_index().is_monotonic_decreasing
    assert np.allclose(result.distance[points.index] ** 2, assigned_sq_distances)
    assert assigned_sq_distances.sum() <= 1.02 * sq_distances.min(axis=1).sum()
    assert assigned_sq_distances.sum() <= 0.45 * (points.values**2).sum()


def test_segments_are_independent_of_partitioning(spark, huge, awkward_dir):
    assert_same_rows(
        *(
            estimates.segment_properties(session, awkward_dir)
            for session in (spark, huge)
        )
    )


@pytest.mark.parametrize("n_kinds", [1, 2, 3])
def test_few_distinct_properties_each_get_own_segment(spark, tmp_path, n_kinds):
    shared_features = {
        "square_footage": Decimal(900),
        "lot_size": Decimal(5000),
        "year_built": 1990,
    }
    facts = [
        {"id": str(key), "bedrooms": 1 + key % n_kinds, **shared_features}
        for key in range(6)
    ]
    segmented_df = estimates.segment_properties(
        spark, write_tables(tmp_path, {"stored_fact": facts})
    )
    assert to_sorted_tuples(segmented_df) == [
        (fact["id"], True, fact["bedrooms"], pytest.approx(0)) for fact in facts
    ]
