"""The warehouse catalog: tables, types, not-null rules, reset."""

from __future__ import annotations

import tempfile

from tidewater.plans import catalog as plan


def test_listing_and_rules(spark, sf001):
    rows = {(r.table_name, r.column_name): (r.data_type, r.nullable)
            for r in plan.create_warehouse(spark, sf001).collect()}
    assert len(rows) == 6 + 5 + 4 + 7 + 6 + 1 + 2 + 2
    assert rows[("fact_events", "time")] == ("TIMESTAMP", False)
    assert rows[("actors", "display_login")] == ("STRING", True)
    assert rows[("events_staging", "actor_id")] == ("BIGINT", True)
    assert rows[("repos", "dwh_start")] == ("DATE", True)


def test_rows_kept_without_reset_and_dropped_with_it(spark, sf001):
    loc = tempfile.mkdtemp(prefix="wh-")
    plan.create_warehouse(spark, sf001, database="wh_keep", location=loc)
    n = spark.table("wh_keep.actors").count()
    assert n > 0
    plan.create_warehouse(spark, sf001, database="wh_keep", location=loc)
    assert spark.table("wh_keep.actors").count() == n
    plan.create_warehouse(spark, sf001, reset=True, database="wh_keep", location=loc)
    assert spark.table("wh_keep.actors").count() == 0
    assert spark.table("wh_keep.repos").count() == 0
