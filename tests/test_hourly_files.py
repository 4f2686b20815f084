"""Star loads that start from gzip files store what they store from tables."""

from __future__ import annotations

import gzip
import json

import pytest

from tests.fixtures import raw_events
from tidewater.operators import star
from tidewater.plans.loads import STAR_COLS, archive_day_batches
from tidewater.sources.files import scan_hourly_files
from tidewater.sources.store import Warehouse


@pytest.fixture(scope="module")
def hourly_files(spark, tmp_path_factory):
    """The hand-written events as gzip files, one for each hour."""
    root = tmp_path_factory.mktemp("archive")
    for row in raw_events(spark).collect():
        event = row.asDict(recursive=True)
        path = root / event.pop("archive_file")
        path.parent.mkdir(exist_ok=True)
        with gzip.open(path, "at") as file:
            file.write(json.dumps(event) + "\n")
    return str(root)


def loaded(spark, raw, folder):
    wh = Warehouse(spark, str(folder))
    star.create_star(wh)
    names = spark.createDataFrame([("ForkEvent",), ("IssuesEvent",), ("PullRequestEvent",)], "name string")
    for batch in archive_day_batches(raw, 25):
        star.load_staged_batch(wh, batch, names, on_unresolved="keep")
    return sorted(map(tuple, star.staged_star(wh).select(*STAR_COLS).collect()))


def test_load_from_gzip_files(spark, hourly_files, tmp_path):
    scanned = scan_hourly_files(spark, f"{hourly_files}/*/*.gz")
    stored = loaded(spark, scanned, tmp_path / "files")
    assert stored and stored == loaded(spark, raw_events(spark), tmp_path / "table")
