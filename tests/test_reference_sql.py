"""Each query with reference SQL against it, over the same tables in DuckDB."""

from __future__ import annotations

import pytest

from loadstar.plans import jobs
from loadstar.plans.oracles import ORACLE_SQL
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, tables_dir), duck(tables_dir), ORACLE_SQL[name])


@pytest.mark.parametrize("name", ["run_duration_stats", "daily_run_totals", "load_throughput", "schema_baseline",
                                  "stale_active_sources"])
def test_session_time_zone_does_not_matter(spark, sf001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(getattr(jobs, name)(spark, sf001), duck(sf001), ORACLE_SQL[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
