"""Check that each model beats its baseline on held-out data, has no data leakage, and is deterministic."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from skyledger.jobs.modelling import write_with_report
from skyledger.models import (
    altitude,
    category,
    forecast,
    ground_status,
    idleness,
    segments,
)
from skyledger.models.training import day_number, final_week_start
from skyledger.queries import models
from skyledger.queries.sql import load_statement
from skyledger.sources.data_folder import DataFolder
from tests.building import (
    SECONDS_PER_DAY,
    make_fact,
    with_observation_keys,
    collect_records,
    state,
    values,
    write_tables,
)
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def data(spark, large_tables) -> DataFolder:
    return DataFolder(spark, large_tables)


@pytest.fixture(scope="module")
def flipped(data):
    """Return the facts repartitioned, with `on_ground` inverted in the final week."""
    facts = data.facts()
    return facts.withColumn(
        "on_ground", col("on_ground") != (day_number() >= final_week_start(facts))
    ).repartition(5)


def test_ground_status(spark, tmp_path, data, flipped):
    inferred = ground_status.infer_ground_status(data.facts())
    predictions = write_with_report(inferred, ground_status.hit_rates, str(tmp_path))
    rows = values(predictions)
    assert [row[:2] for row in rows] == run_sql(
        data.folder,
        """SELECT observation_key, on_ground FROM fact_observation
        QUALIFY on_ground IS NULL OR snapshot_ts::DATE > max(snapshot_ts::DATE) OVER () - 7 ORDER BY 1""",
    )
    assert all(
        0 <= probability <= 1 and predicted == (probability >= 0.5)
        for _, _, probability, predicted in rows
    )
    recall_by_label = {
        label: statistics.mean(row[3] == label for row in rows if row[1] == label)
        for label in (False, True)
    }
    assert min(recall_by_label.values()) >= 0.9
    assert dict(
        values(spark.read.parquet(str(tmp_path / "report")), "on_ground", "hit_rate")
    ) == pytest.approx(recall_by_label)
    assert values(
        ground_status.infer_ground_status(flipped).drop("on_ground")
    ) == values(predictions.drop("on_ground"))


def test_aircraft_category(spark, data):
    predictions = models.infer_aircraft_category(spark, data.folder)
    eligible_aircraft = run_sql(
        data.folder,
        f"""SELECT icao24, category FROM ({load_statement("observations")}) LEFT JOIN dim_registry USING (icao24)
        WHERE NOT on_ground GROUP BY 1, 2 HAVING count(*) >= 5 ORDER BY 1""",
    )
    training_labels = {
        address: label
        for address, label in eligible_aircraft
        if label is not None and address[-1] not in "0123"
    }
    rows = values(predictions)
    assert [row[:2] for row in rows] == [
        row for row in eligible_aircraft if row[0] not in training_labels
    ]
    assert {row[2] for row in rows} <= set(training_labels.values())

    held_out = [row[1:] for row in rows if row[1] is not None]
    majority_class = statistics.mode(training_labels.values())
    assert sum(actual != predicted for actual, predicted in held_out) <= 0.6 * sum(
        actual != majority_class for actual, _ in held_out
    )
    assert all(
        count == held_out.count(tuple(pair))
        for *pair, count in values(category.confusion_counts(predictions))
    )
    assert (
        values(
            category.infer_category(
                data.facts().repartition(5), data.aircraft(), data.registry()
            )
        )
        == rows
    )


@pytest.mark.parametrize("tables", ["medium_tables", "large_tables"])
def test_usage_segments(spark, request, tables):
    data = DataFolder(spark, request.getfixturevalue(tables))
    segmented = models.usage_segments(spark, data.folder)
    profiles = np.array(values(segmented, *segments.PROFILE_FEATURES, "segment"))
    features, labels = np.column_stack(
        [np.log(profiles[:, 0]), profiles[:, 1:4]]
    ), profiles[:, 4].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.9
    )
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert values(segments.segment_profiles(segmented), "segment", "aircraft") == list(
        enumerate(np.bincount(labels))
    )
    rerun_segments = segments.segment_aircraft_by_usage(
        data.facts().repartition(5), data.aircraft()
    )
    assert values(rerun_segments, "icao24", "segment") == values(
        segmented, "icao24", "segment"
    )


def test_traffic_forecast(data, flipped):
    hourly_traffic = run_sql(
        data.folder,
        """WITH polls AS (
            SELECT snapshot_ts, count(DISTINCT aircraft_key) FILTER (NOT on_ground) AS traffic
            FROM fact_observation GROUP BY 1
        )
        SELECT hour::DATE > max(hour::DATE) OVER () - 7, count(*), avg(traffic)
        FROM (SELECT *, date_trunc('hour', snapshot_ts) AS hour FROM polls) GROUP BY hour ORDER BY hour""",
    )
    forecasts = forecast.forecast_traffic(data.facts())
    rows = values(forecasts)
    assert [row[1:3] for row in rows] == [
        hour[1:] for hour in hourly_traffic if hour[0]
    ]
    baseline = statistics.mean(
        actual for is_test, _, actual in hourly_traffic if not is_test
    )
    actual, predicted = np.array([row[2:4] for row in rows]).T
    errors = (np.abs(actual - predicted).mean(), np.abs(actual - baseline).mean())
    assert errors[0] <= 0.8 * errors[1]
    assert values(forecast.forecast_errors(forecasts))[0][1:] == pytest.approx(errors)
    assert values(forecast.forecast_traffic(flipped), "hour_start", "forecast") == [
        (row[0], row[3]) for row in rows
    ]


def test_missing_altitude(data):
    predictions = altitude.fill_missing_altitude(data.staged_states())
    rows = values(predictions)
    assert [row[:3] for row in rows] == run_sql(
        data.folder,
        """SELECT DISTINCT source_file, line_no, baro_altitude FROM staged_states
        WHERE NOT on_ground AND geo_altitude IS NOT NULL AND (baro_altitude IS NULL OR line_no % 5 = 0)
        ORDER BY 1, 2""",
    )
    baseline_error, model_error = (
        statistics.median(abs(row[n] - row[2]) for row in rows if row[2] is not None)
        for n in (4, 3)
    )
    assert model_error < baseline_error
    assert [
        row[2] for row in values(altitude.held_out_errors(predictions))
    ] == pytest.approx([baseline_error, model_error], abs=1)

    shift = when(col("line_no") % 5 == 0, 500).otherwise(0)
    shifted = (
        data.staged_states()
        .withColumn("baro_altitude", col("baro_altitude") + shift)
        .repartition(5)
    )
    rerun_predictions = altitude.fill_missing_altitude(shifted)
    assert values(rerun_predictions.drop("baro_altitude")) == values(
        predictions.drop("baro_altitude")
    )


def test_idle_week(data, flipped):
    predictions = idleness.predict_idle_week(*data.star())
    rows = values(predictions)
    assert [row[:2] for row in rows] == run_sql(
        data.folder,
        f"""SELECT icao24, count(*) FILTER (in_test AND NOT on_ground) = 0
        FROM (SELECT *, snapshot_date > max(snapshot_date) OVER () - 7 AS in_test FROM ({load_statement("observations")}))
        GROUP BY 1 HAVING NOT bool_and(in_test) ORDER BY 1""",
    )
    idle_scores, active_scores = (
        np.array([row[2] for row in rows if row[1] == label]) for label in (True, False)
    )
    auc = (np.sign(idle_scores[:, None] - active_scores).mean() + 1) / 2
    assert auc >= 0.65
    assert collect_records(idleness.area_under_curve(predictions))[0][
        "area_under_curve"
    ] == pytest.approx(auc)
    rerun_predictions = idleness.predict_idle_week(flipped, data.aircraft())
    assert values(rerun_predictions.drop("was_idle")) == values(
        predictions.drop("was_idle")
    )


@pytest.fixture(scope="module")
def toy_fleet(tmp_path_factory) -> str:
    """Five weeks of synthetic data with simple patterns, plus nulls, outliers and duplicate rows.

    Even keys are aeroplanes, airborne every noon and on the ground every night. Odd keys are gliders that fly one day only.
    """
    rng = random.Random(2)
    facts = []
    for key in range(32):
        base_speed, base_altitude = (25.0, 800.0) if key % 2 else (200.0, 9000.0)
        for day in [key // 2] if key % 2 else range(35):
            noon = day * SECONDS_PER_DAY + 12 * 3600
            facts += [
                make_fact(
                    key,
                    noon + n,
                    ground_speed=rng.gauss(base_speed, 2),
                    altitude=base_altitude + key,
                )
                for n in range(8)
            ]
            facts.append(
                make_fact(key, day * SECONDS_PER_DAY, True, ground_speed=rng.random())
            )
    for anomaly in (
        {"on_ground": None},
        {"ground_speed": None},
        {"altitude": 36000.0},
        {"ground_speed": 1700.0},
    ):
        for row in rng.sample(facts, 20):
            row |= anomaly

    climb = [
        {"geo_altitude": 9.0 * n, "baro_altitude": 9.0 * n - 70} for n in range(99)
    ]
    staged = [
        state("a", n, "f", n, on_ground=False, **readings)
        for n, readings in enumerate(climb)
    ]
    staged[1]["baro_altitude"], staged[2]["baro_altitude"], staged[5]["snapshot_ts"] = (
        36000.0,
        None,
        None,
    )
    return write_tables(
        tmp_path_factory.mktemp("toy"),
        fact_observation=with_observation_keys(facts + rng.sample(facts, 50)),
        dim_aircraft=[(key, f"{key:06x}") for key in range(32)],
        dim_registry=[
            (f"{key:06x}", None, None, None, "Glider" if key % 2 else "Aeroplane")
            for key in range(30)
        ],
        staged_states=staged + staged[:10],
    )


def test_models_learn_patterns_in_synthetic_data(spark, toy_fleet):
    ground_predictions = values(
        models.infer_ground_status(spark, toy_fleet), "on_ground", "predicted_ground"
    )
    assert (
        statistics.mean(
            actual == predicted
            for actual, predicted in ground_predictions
            if actual is not None
        )
        > 0.99
    )

    category_predictions = values(
        models.infer_aircraft_category(spark, toy_fleet), "icao24", "predicted_category"
    )
    assert len(category_predictions) == 10
    assert {
        (int(address, 16) % 2, predicted) for address, predicted in category_predictions
    } == {(0, "Aeroplane"), (1, "Glider")}

    profiles = values(models.usage_segments(spark, toy_fleet), "icao24", "segment")
    assert len({(int(address, 16) % 2, segment) for address, segment in profiles}) == 5

    forecasts = values(models.forecast_traffic(spark, toy_fleet), "actual", "forecast")
    assert [predicted for _, predicted in forecasts] == pytest.approx(
        [actual for actual, _ in forecasts], abs=1
    )

    idle_predictions = values(
        models.predict_idle_week(spark, toy_fleet), "was_idle", "idle_probability"
    )
    assert [probability > 0.5 for _, probability in idle_predictions] == [
        False
    ] * 16 + [True] * 16

    altitude_predictions = values(
        models.fill_missing_altitude(spark, toy_fleet), "line_no", "predicted_altitude"
    )
    assert altitude_predictions == [
        (n, 9.0 * n - 70) for n in sorted([2, *range(0, 99, 5)])
    ]


def test_single_training_category_is_always_predicted(spark, toy_fleet):
    data = DataFolder(spark, toy_fleet)
    predictions = category.infer_category(
        *data.star(), data.registry().filter("icao24 = '000005'")
    )
    assert set(values(predictions, "predicted_category")) == {("Glider",)}


def test_models_handle_minimal_training_data(spark, tmp_path):
    readings = {"ground_speed": 100.0, "altitude": 900.0}
    folder = write_tables(
        tmp_path,
        dim_aircraft=[(1, "a")],
        fact_observation=with_observation_keys(
            [make_fact(1, seconds, **readings) for seconds in range(5)]
        ),
        staged_states=[state("a", None, on_ground=False, geo_altitude=5.0)],
    )
    assert (
        values(models.infer_ground_status(spark, folder), "predicted_ground")
        == [(False,)] * 5
    )
    assert values(models.infer_aircraft_category(spark, folder)) == [("a", None, None)]
    assert values(models.usage_segments(spark, folder)) == [
        ("a", 5, 1.0, 100.0, 900.0, 0)
    ]
    assert values(models.forecast_traffic(spark, folder), "actual", "forecast") == [
        (1.0, None)
    ]
    assert values(
        models.fill_missing_altitude(spark, folder), "predicted_altitude"
    ) == [(5.0,)]
    assert values(models.predict_idle_week(spark, folder)) == []


@pytest.mark.parametrize(("training_weeks", "examples"), [(2, 2), (None, 8)])
def test_idle_week_training_window_is_configurable(
    spark, tmp_path, training_weeks, examples
):
    daily_airborne_facts = with_observation_keys(
        make_fact(1, day * SECONDS_PER_DAY) for day in range(70)
    )
    folder = DataFolder(
        spark,
        write_tables(
            tmp_path, fact_observation=daily_airborne_facts, dim_aircraft=[(1, "a")]
        ),
    )
    predictions = idleness.predict_idle_week(*folder.star(), training_weeks)
    assert values(predictions, "idle_probability") == [(1 / (examples + 2),)]
