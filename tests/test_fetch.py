"""Downloads from a folder of hourly files, and what a second run asks for."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidewater.operators.archive import expected_hours
from tidewater.sources.fetch import fetch_missing, spread


def test_second_run_fetches_what_is_missing(spark, tmp_path):
    manifest = expected_hours(spark, "2024-02-28", "2024-03-01").filter("hour < 4")
    paths = sorted(r.path for r in manifest.collect())
    late = paths[::3]

    def deliver(names):
        for name in names:
            target = tmp_path / "host" / name
            os.makedirs(target.parent, exist_ok=True)
            target.write_bytes(name.encode())

    def fetch():
        log = fetch_missing(manifest, f"file://{tmp_path}/host", f"file://{tmp_path}/landing",
                            f"{tmp_path}/attempts", days_per_commit=2)
        return sorted((r.path, r.http_status) for r in log.collect())

    deliver(set(paths) - set(late))
    first = fetch()
    assert first == sorted((p, 404 if p in late else 200) for p in paths)
    deliver(late)
    assert fetch() == sorted(first + [(p, 200) for p in late])
    assert fetch() == sorted(first + [(p, 200) for p in late])
    assert all((tmp_path / "landing" / p).read_bytes() == p.encode() for p in paths)


def test_downloads_use_several_tasks(spark):
    paths = spark.range(500).select(F.col("id").cast("string").alias("path")).distinct()
    assert spread(paths, 8).select(F.spark_partition_id().alias("p")).distinct().count() == 8
