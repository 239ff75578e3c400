"""Validate queries that have no reference SQL against brute-force results or error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from landfall.estimates import queries
from landfall.estimates.sampling import stratified_sample
from landfall.estimates.sketches import PERCENTILES, busiest_routes
from landfall.home_climate.queries import climate_effect_on_arrivals
from landfall.networks.queries import country_attraction_rank
from tests import brute_force
from tests.comparing import run_sql, assert_same_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def test_distinct_admissions_are_within_five_percent(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """SELECT ['extract_country', 'extract', 'country', 'total']
            [grouping(extract_file, i94res) + 1], extract_file, i94res, count(DISTINCT admnum)
        FROM records WHERE admnum <> 0 GROUP BY CUBE (extract_file, i94res)""",
    )
    rows = queries.approx_distinct_admissions(spark, data_dir).collect()
    estimates = {row[:3]: row.admissions for row in rows}
    assert len(rows) == len(exact_counts)
    for *group, exact_count in exact_counts:
        assert abs(estimates[tuple(group)] - exact_count) <= max(2, 0.05 * exact_count)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sorted_temps = dict(
        run_sql(
            data_dir,
            """SELECT country, list(temperature ORDER BY temperature) FROM readings
            WHERE country IS NOT NULL AND temperature IS NOT NULL GROUP BY country""",
        )
    )
    rows = queries.approx_temperature_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(c, p) for c in sorted_temps for p in PERCENTILES]
    )
    for country, percentile, count, estimate in rows:
        assert count == len(sorted_temps[country])
        assert (
            bisect_left(sorted_temps[country], estimate)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            bisect_right(sorted_temps[country], estimate)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_busiest_routes_match_exact_counts(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """SELECT airline, fltno, i94port, count(*) AS n, sum(count(*)) OVER () AS total
        FROM raw_arrivals WHERE (airline || fltno || i94port) IS NOT NULL
        GROUP BY airline, fltno, i94port QUALIFY n * 1000 >= total""",
    )
    assert exact_counts
    assert_same_rows(
        queries.approx_busiest_routes(spark, data_dir).collect(), exact_counts
    )


def test_detects_route_at_threshold_in_long_tailed_data(spark):
    flight_expr = "CASE WHEN id % 1000 = 1 THEN 'edge' WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END"
    records = spark.range(200_000).selectExpr(
        "'A' AS airline", f"{flight_expr} AS fltno", "'P' AS i94port"
    )
    assert {row.fltno for row in busiest_routes(records).collect()} == {"edge", "hot"}


def test_stratified_sample_meets_quota_per_stratum(spark, data_dir):
    rows = run_sql(data_dir, "SELECT src_pos, i94res, arrival_date FROM dated_entries")
    entries = {row[0]: row for row in rows}
    sample = queries.stratified_entry_sample(spark, data_dir).collect()

    def get_stratum(row):
        return row[1], row[2].replace(day=1)

    stratum_sizes = Counter(map(get_stratum, entries.values()))
    sample_sizes = Counter(map(get_stratum, sample))
    assert sample_sizes == {
        stratum: math.ceil(size / 100) for stratum, size in stratum_sizes.items()
    }
    assert len({row.src_pos for row in sample}) == len(sample)
    for row in sample:
        assert row == (
            *entries[row.src_pos],
            stratum_sizes[get_stratum(row)] / sample_sizes[get_stratum(row)],
        )

    early_month_count = sum(row[2].day <= 15 for row in entries.values())
    estimate = sum(row.weight for row in sample if row.arrival_date.day <= 15)
    assert abs(estimate - early_month_count) <= 2.5 * math.hypot(
        *(row.weight for row in sample)
    )


def test_sample_depends_on_seed_not_partitioning(spark, as_if_large):
    def get_sampled_ids(partitions, seed):
        df = spark.range(60_000, numPartitions=partitions).selectExpr(
            "id", "least(id, 2) AS kind"
        )
        return {
            row.id for row in stratified_sample(df, ["kind"], "id", 100, seed).collect()
        }

    sampled_ids = get_sampled_ids(partitions=1, seed=0)
    assert len(sampled_ids) == 1 + 1 + 600
    assert (
        get_sampled_ids(partitions=7, seed=0)
        == sampled_ids
        != get_sampled_ids(partitions=1, seed=1)
    )


def test_cell_level_raking_matches_row_level_raking(spark, data_dir):
    entries = run_sql(
        data_dir,
        "SELECT i94res, i94visa, month, i94bir > 0 AND gender IS NOT NULL FROM dated_entries",
    )
    cell_counts = Counter(brute_force.rake(entries, 10))
    expected = [
        (month.year, month.month, residence, reason, count, weight)
        for ((residence, reason, month), weight), count in cell_counts.items()
    ]
    assert_same_rows(queries.rake_complete_entries(spark, data_dir).collect(), expected)


def test_attraction_rank_matches_exact_pagerank(spark, data_dir):
    edges = run_sql(
        data_dir,
        "SELECT i94cit, i94res, count(*) FROM entries WHERE i94cit <> i94res GROUP BY ALL",
    )
    inflow, outflow = Counter(), Counter()
    for source, target, weight in edges:
        outflow[source] += weight
        inflow[target] += weight
    scores = brute_force.pagerank(edges)
    expected = [
        (code, score, inflow[code], outflow[code]) for code, score in scores.items()
    ]
    assert_same_rows(country_attraction_rank(spark, data_dir).collect(), expected)


def test_climate_effect_matches_dummy_variable_regression(spark, data_dir):
    panel = run_sql(
        data_dir,
        """SELECT i94visa, i94res, month, home_temp, ln(count(*)) FROM entries
        JOIN (SELECT i94res, month, avg(temperature) AS home_temp FROM home_readings GROUP BY ALL)
        USING (i94res, month) WHERE i94visa IN ('1', '2', '3') GROUP BY ALL""",
    )
    expected = [
        (
            reason,
            *brute_force.fit_two_way_fixed_effects(
                [row[1:] for row in panel if row[0] == reason]
            ),
        )
        for reason in "123"
    ]
    assert_same_rows(climate_effect_on_arrivals(spark, data_dir).collect(), expected)
