import pytest

from tests.compare import assert_same_rows, duck
from tributary.plans import fleet as jobs


@pytest.fixture(scope="module")
def con(tables):
    return duck(tables)


CASES = [
    (jobs.decode_positions, jobs.DECODE_POSITIONS_SQL, None),
    (jobs.tracked_positions, jobs.TRACKED_POSITIONS_SQL, None),
    (jobs.latest_positions, jobs.LATEST_POSITIONS_SQL, None),
    (jobs.vehicle_arrival_order_positions, jobs.ARRIVAL_ORDER_POSITIONS_SQL, None),
    (jobs.position_rejects, jobs.POSITION_REJECTS_SQL, None),
    (jobs.route_points, jobs.ROUTE_POINTS_SQL, None),
    (jobs.route_positions, jobs.ROUTE_POSITIONS_SQL, ["busId", "seq", "timestamp", "latitude", "longitude"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, con, job, sql, columns):
    assert_same_rows(job(spark, tables), con, sql, columns)


def test_route_keys_are_unique_and_stable(spark, tables):
    first = jobs.route_positions(spark, tables).select("busId", "seq", "key")
    again = jobs.route_positions(spark, tables).select("busId", "seq", "key")
    assert first.select("key").distinct().count() == first.count()
    assert first.exceptAll(again).count() == 0
    assert first.where("key NOT RLIKE '^[0-9]{3,}_[0-9a-f]{32}$'").count() == 0


def test_route_coverage_matches_brute_force(spark, tables):
    import json

    from tributary.operators import fleet as ops

    routes = {
        r["bus_id"]: (json.loads(r["doc"]).get("features") or [{}])[0].get("geometry", {}).get("coordinates")
        for r in spark.read.parquet(f"{tables}/bus_routes.parquet").collect()
    }
    decoded = ops.decode_positions(jobs.position_messages(spark, tables), keep=[]).collect()
    visits = {}
    for r in decoded:
        points = routes.get(r["busId"])
        if not points or None in (r["busId"], r["event_time"], r["latitude"], r["longitude"]):
            continue
        dists = [((p[0] - r["longitude"]) ** 2 + (p[1] - r["latitude"]) ** 2, i) for i, p in enumerate(points)]
        key = (r["busId"], r["event_time"].date(), len(points))
        visits.setdefault(key, []).append(min(dists)[1])
    want = {k: (len(v), len(set(v))) for k, v in visits.items()}
    got = {
        (r["busId"], r["day"], r["n_points"]): (r["positions"], r["vertices_visited"])
        for r in jobs.vehicle_route_coverage(spark, tables).collect()
    }
    assert got == want
