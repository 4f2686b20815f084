"""Load requests carried out on stored tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tests.conftest import duck
from tidewater.plans import requests, statement


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_requests_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(requests.run_load_requests(spark, base), duck(base), statement("run_load_requests"))


def test_overlapping_requests_extract_a_day_once(spark, sf001, tmp_path):
    base = tmp_path / "tables"
    asked = [(1, "2024-03-01"), (2, "2024-03"), (3, "2024-03-01"), (4, "2024-13"), (5, None)]
    spark.createDataFrame(asked, "request_id bigint, period string").write.parquet(
        f"{base}/load_requests.parquet")
    for name in ("activity_events", "fetch_log"):
        (base / f"{name}.parquet").symlink_to(f"{sf001}/{name}.parquet")
    out = str(tmp_path / "out")
    for _ in range(2):
        found = {r.request_id: r for r in
                 requests.run_load_requests(spark, str(base), out_dir=out).collect()}
        assert [found[i].expected_files for i in range(1, 6)] == [24, 31 * 24, 24, 0, 0]
        assert found[1][2:] == found[3][2:] and found[1].kept_events > 0
        assert spark.read.parquet(f"{out}/extract").count() == found[2].kept_events
        missing = spark.read.parquet(f"{out}/never_fetched").count()
        assert missing == found[2].expected_files - found[2].fetched_files
