"""Test model accuracy on held-out entries against naive baselines."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest

from landfall.learning import queries
from landfall.learning.climate_types import CLIMATE_TYPES, cluster_stations
from landfall.learning.forecast import forecast_daily_arrivals
from landfall.model.entries import read_entries, to_entries
from landfall.model.readings import read_readings, to_readings
from landfall.sources.inputs import read_input
from tests.building import (
    create_input_df,
    make_temperature_reading,
    make_arrival_record,
    to_sas_date,
    write_inputs,
)
from tests.comparing import run_sql, assert_same_rows

pytestmark = pytest.mark.filterwarnings(
    "error::landfall.learning.convergence.ConvergenceWarning"
)

KNOWN_STATE_SQL = "(SELECT code FROM state_codes WHERE code = i94addr AND code <> '99')"


def split(data_dir, label_sql):
    """Return the training labels and (src_pos, label) for each held-out or unlabelled entry."""
    rows = run_sql(
        data_dir, f"SELECT src_pos, {label_sql}, admnum % 5 <> 0 FROM entries"
    )
    train_labels = [
        label for _, label, is_train in rows if is_train and label is not None
    ]
    return train_labels, [row[:2] for row in rows if not row[2] or row[1] is None]


@pytest.mark.parametrize("folder", ["tiny_dir", "sample_dir", "awkward_dir"])
class TestHeldOutEntries:
    """Check held-out predictions. Accuracy is not checked on awkward_dir, whose rows are random."""

    def test_stay_length(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        train_labels, expected = split(data_dir, "if(stay >= 0, stay, NULL)")
        rows = queries.predict_stay_length(spark, data_dir).collect()
        assert_same_rows([row[:2] for row in rows], expected)
        assert all(0 <= row.predicted_stay < math.inf for row in rows)

        actual, predicted = np.array(
            [row[1:] for row in rows if row.actual_stay is not None]
        ).T
        if folder != "awkward_dir":
            assert (
                abs(actual - predicted).sum()
                <= 0.8 * abs(actual - np.median(train_labels)).sum()
            )

    def test_trip_reason(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        train_labels, expected = split(
            data_dir, "if(i94visa IN ('1', '2', '3'), i94visa::INT, NULL)"
        )
        rows = queries.impute_trip_reason(spark, data_dir).collect()
        assert_same_rows([row[:2] for row in rows], expected)
        assert all(min(row[2:]) > 0 and math.isclose(sum(row[2:]), 1) for row in rows)

        labelled = [row for row in rows if row.actual_reason]
        counts = Counter(train_labels)
        log_loss = -sum(math.log(row[f"p{row.actual_reason}"]) for row in labelled)
        baseline_loss = -sum(
            math.log(counts[row.actual_reason] / len(train_labels)) for row in labelled
        )
        if folder != "awkward_dir":
            assert log_loss <= 0.8 * baseline_loss

    def test_destination(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        train_labels, expected = split(data_dir, KNOWN_STATE_SQL)
        rows = queries.impute_destination_state(spark, data_dir).collect()
        assert_same_rows([row[:2] for row in rows], expected)
        assert {row.predicted_state for row in rows} <= set(train_labels)

        majority_class = Counter(train_labels).most_common(1)[0][0]
        num_correct = sum(row.actual_state == row.predicted_state for row in rows)
        if folder != "awkward_dir":
            assert num_correct >= 3 * sum(
                row.actual_state == majority_class for row in rows
            )


@pytest.mark.parametrize(
    "training", [[], [make_arrival_record(1)]], ids=["no_entry", "one_entry"]
)
def test_models_handle_empty_or_single_row_training_set(spark, tmp_path, training):
    unseen = make_arrival_record(
        5, i94res=None, i94port="NEW", i94bir=None, gender=None, i94mode=7
    )
    data_dir = write_inputs(
        tmp_path, raw_arrivals=[*training, unseen], state_codes=[("CA", "Calla")]
    )
    (stay,) = queries.predict_stay_length(spark, data_dir).collect()
    (reason,) = queries.impute_trip_reason(spark, data_dir).collect()
    (state,) = queries.impute_destination_state(spark, data_dir).collect()
    if training:
        assert stay.predicted_stay == pytest.approx(5) and state.predicted_state == "CA"
        assert reason.p2 > max(reason.p1, reason.p3) and min(reason[2:]) > 0
    else:
        assert {*stay[2:], *reason[2:], *state[2:]} == {None}


@pytest.mark.parametrize("history_from", ["2000-01-01", "2016-06-01"])
def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, history_from):
    counts = Counter(
        run_sql(sample_dir, "SELECT i94addr, arrival_date FROM dated_entries")
    )
    entries_df = read_entries(spark, sample_dir).filter(
        f"arrival_date >= DATE '{history_from}'"
    )
    states_df = read_input(spark, sample_dir, "state_codes")
    rows = forecast_daily_arrivals(entries_df, states_df, date(2017, 1, 1)).collect()

    assert len({row[:2] for row in rows}) == len(rows) == states_df.count() * 28
    assert all(
        row.actual == counts[row[:2]] and 0 <= row.forecast < math.inf for row in rows
    )
    baseline = [
        counts[row.state_code, date(2016, 12, 25 + (row.day.day - 1) % 7)]
        for row in rows
    ]
    actual, forecast = np.array([row[2:] for row in rows]).T
    assert ((actual - forecast) ** 2).sum() <= 0.85 * ((actual - baseline) ** 2).sum()


def test_forecast_ignores_future_entries(spark, awkward_dir):
    entries_df = read_entries(spark, awkward_dir)
    states_df = read_input(spark, awkward_dir, "state_codes")
    with_future, without_future = (
        forecast_daily_arrivals(df, states_df, date(2017, 1, 1))
        .drop("actual")
        .collect()
        for df in (entries_df, entries_df.filter("arrival_year < 2017"))
    )
    assert_same_rows(with_future, without_future)


def test_forecast_uses_entries_from_earlier_years(spark):
    def forecast_total(*records):
        entries_df = to_entries(create_input_df(spark, "raw_arrivals", records))
        states_df = create_input_df(spark, "state_codes", [("NY", "Newark")])
        rows = forecast_daily_arrivals(
            entries_df, states_df, date(2016, 1, 11)
        ).collect()
        return sum(row.forecast for row in rows)

    old_record = make_arrival_record(2, arrdate=to_sas_date(2014, 6, 1), i94addr="NY")
    assert (
        forecast_total(make_arrival_record(1))
        == 0
        < forecast_total(make_arrival_record(1), old_record)
    )


def test_six_climate_clusters_explain_most_profile_variance(
    spark, warehouse, sample_dir
):
    profiles = {
        tuple(station.values()): np.array(normals)
        for station, normals in run_sql(
            sample_dir,
            """SELECT station, list(normal ORDER BY number) FROM (
                SELECT station, month(month) AS number, avg(temperature) AS normal
                FROM station_months GROUP BY ALL
            ) GROUP BY station HAVING count(*) = 12""",
        )
    }
    rows = cluster_stations(warehouse, read_readings(spark, sample_dir)).collect()
    assert_same_rows(
        [row[:5] for row in rows], [(*s, float(p.mean())) for s, p in profiles.items()]
    )

    clusters = [
        np.array([profiles[row[:4]] for row in rows if row.cluster == n])
        for n in range(6)
    ]
    centroids = [
        (n, len(cluster), *cluster.mean(axis=0).tolist())
        for n, cluster in enumerate(clusters)
    ]
    assert_same_rows(warehouse.read(CLIMATE_TYPES).collect(), centroids)
    within_cluster_sse = sum(
        len(cluster) * cluster.var(axis=0).sum() for cluster in clusters
    )
    assert (
        within_cluster_sse
        <= 0.15 * len(rows) * np.concatenate(clusters).var(axis=0).sum()
    )


def test_identical_profiles_share_cluster_with_few_stations(spark, warehouse):
    city_temps = {"Ash": 1.1, "Birch": 1.1, "Cedar": 25.0}
    rows = [
        make_temperature_reading(f"2000-{m:02d}-01", t, city)
        for city, t in city_temps.items()
        for m in range(1, 13)
    ]
    stations_df = cluster_stations(
        warehouse, to_readings(create_input_df(spark, "city_temperatures", rows))
    )
    cluster_by_city = dict(stations_df.select("city", "cluster").collect())
    assert (
        cluster_by_city["Ash"] == cluster_by_city["Birch"] != cluster_by_city["Cedar"]
    )
