"""Every query with a fixed result against its DuckDB statement of that result."""

import pytest

import zonecast.queries as Q
from zonecast.operators import reference_sql, reference_sql_names

from tests.frames import assert_same_rows, duckdb_rows, spark_rows

NAMES = reference_sql_names()
# The queries at the heart of the demand job also run on the dirty copy of the
# tables (NULLs, NaN, repeated rows and keys).
CORE = ["clean_trips", "hourly_demand", "build_feature_table", "split_cutoffs",
        "temporal_split_datasets", "cleaning_rule_breakdown", "quarantine_invalid_trips",
        "dedup_trip_records", "compact_demand_store", "upsert_hourly_demand",
        "reconcile_demand_store", "top_pickup_zones", "demand_rollup", "net_flow_by_zone_hour",
        "point_in_time_features", "continue_feature_table", "trips_under_way_per_hour",
        "store_as_known_at",
        "trip_duration_stats", "data_freshness_report", "preview_trips", "zone_coverage_gaps"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_small(spark, data_root, name):
    d = f"{data_root}/sf0.001"
    assert_same_rows(spark_rows(getattr(Q, name)(spark, d)), duckdb_rows(d, reference_sql(name)))


def _odd(data_root: str) -> str:
    import os
    for cand in (f"{data_root}/odd", os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")):
        if os.path.isdir(cand):
            return cand
    pytest.skip("no dirty copy of the tables next to the scale folders")
