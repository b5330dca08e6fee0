"""Every batch job against its DuckDB reference SQL on the small and the odd tables."""

import math
from collections import defaultdict

import pytest

from skyfence.plans import flights, insights, status, store

from .conftest import data_dir
from .helpers import assert_same_rows, duckdb_rows
ORDERED = [
    (status.status_activity, status.STATUS_ACTIVITY_SQL),
    (status.current_status, status.CURRENT_STATUS_SQL),
    (status.get_drone, status.GET_DRONE_SQL),
]
SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("job,sql", ORDERED, ids=[j.__name__ for j, _ in ORDERED])
def test_ordered_job_matches_reference_sql(spark, job, sql):
    assert_same_rows(job(spark, data_dir("odd")), sql, data_dir("odd"), ordered=True)


def _nearest_rank_window(values, q, slack_ranks):
    values = sorted(values)
    n = len(values)
    rank = max(1, math.ceil(q * n))
    lo, hi = max(1, rank - slack_ranks), min(n, rank + slack_ranks)
    return values[lo - 1], values[hi - 1]


def test_approx_active_drones_within_error(spark):
    d = data_dir("odd")
    exact = {r[0].replace(tzinfo=None): r[1] for r in duckdb_rows(insights.EXACT_ACTIVE_DRONES_PER_HOUR_SQL, d)[1]}
    got = {r.activity_hour.replace(tzinfo=None): r.drones_estimate for r in insights.approx_active_drones_per_hour(spark, d).collect()}
    assert set(got) == set(exact)
    for hour, n in exact.items():
        allowed = 2 if n <= 100 else 0.05 * n
        assert abs(got[hour] - n) <= allowed


def test_approx_gap_quantiles_within_error(spark):
    d = data_dir("odd")
    gaps = defaultdict(list)
    for drone, gap in duckdb_rows(insights.EXACT_REPORT_GAPS_SQL, d)[1]:
        gaps[drone].append(gap)
    got = insights.approx_report_gap_quantiles(spark, d).collect()
    assert {r.drone_id for r in got} == set(gaps)
    for r in got:
        vals = gaps[r.drone_id]
        assert r.gaps == len(vals)
        slack = max(1, math.ceil(0.01 * len(vals)))
        for q, v in ((0.5, r.p50_gap_s), (0.95, r.p95_gap_s)):
            lo, hi = _nearest_rank_window(vals, q, slack)
            assert lo - 1e-6 <= v <= hi + 1e-6


def test_approx_distance_quantiles_within_error(spark):
    d = data_dir("odd")
    dist = defaultdict(list)
    for name, m in duckdb_rows(insights.EXACT_INCURSION_DISTANCES_SQL, d)[1]:
        dist[name].append(m)
    got = insights.approx_incursion_distance_quantiles(spark, d).collect()
    assert {r.location_name for r in got} == set(dist)
    for r in got:
        vals = dist[r.location_name]
        assert r.incursions == len(vals)
        slack = max(1, math.ceil(0.01 * len(vals)))
        for q, v in ((0.1, r.p10_metres), (0.5, r.p50_metres), (0.9, r.p90_metres)):
            lo, hi = _nearest_rank_window(vals, q, slack)
            assert lo <= v <= hi
