"""Distributed download of hourly archive files.

The manifest of wanted files is spread over tasks; each task fetches its
files from the archive host and writes the bytes unchanged to shared
storage, then reports one row per attempt.  Python runs here because the
work is network and file I/O, not data processing.

The attempts are kept in a ledger, a Parquet folder.  A download that stopped
part-way, or found files missing, goes on from there: only files without a
successful attempt are asked for again.
"""

from __future__ import annotations

import datetime as dt
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.paths import path_exists

ATTEMPTS = "path string, http_status int, bytes long, fetched_at timestamp, attempt int, error string"


def _fetch_partition(base_url: str, dest: str, retries: int, timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs
        filesystem, root = pafs.FileSystem.from_uri(dest)
        for batch in batches:
            out = []
            for path in batch["path"]:
                for attempt in range(1, retries + 1):
                    status, size, error = None, None, None
                    try:
                        target = f"{root.rstrip('/')}/{path}"
                        filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                        with urllib.request.urlopen(f"{base_url.rstrip('/')}/{path}",
                                                    timeout=timeout) as resp, \
                                filesystem.open_output_stream(f"{target}.part") as f:
                            status = getattr(resp, "status", None) or 200
                            size = 0
                            # Copied in chunks: an hourly file never sits in memory whole.
                            while chunk := resp.read(1 << 20):
                                f.write(chunk)
                                size += len(chunk)
                            wanted = resp.headers.get("Content-Length")
                        if wanted is not None and int(wanted) != size:
                            raise OSError(f"{size} of {wanted} bytes arrived")
                        filesystem.move(f"{target}.part", target)
                    except urllib.error.HTTPError as exc:
                        status, error = exc.code, str(exc)
                    except (OSError, http.client.HTTPException) as exc:
                        # No answer or a broken one: recorded without a status, and tried again.
                        # A mirror folder (file:) says by this error that it lacks the file.
                        absent = isinstance(getattr(exc, "reason", None), FileNotFoundError)
                        status, size, error = 404 if absent else None, None, str(exc)
                    out.append((path, status, size, dt.datetime.now(dt.timezone.utc)
                                .replace(tzinfo=None), attempt, error))
                    if status is not None and status < 500:
                        break
                    if attempt < retries:
                        time.sleep(min(2 ** attempt, 30))
            yield pd.DataFrame(out, columns=["path", "http_status", "bytes", "fetched_at",
                                             "attempt", "error"])
    return run


def fetch_files(manifest: DataFrame, base_url: str, dest: str, tasks: int | None = None,
                retries: int = 3, timeout: float = 60.0) -> DataFrame:
    """Download ``base_url/<path>`` for each distinct ``path`` of the manifest
    into ``dest/<path>``; one row per attempt.  Server and network errors are
    retried (the latter have no status), missing files are not.  A file gets
    its name when it is complete."""
    n = tasks or int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return spread(manifest.select("path").distinct(), n).mapInPandas(
        _fetch_partition(base_url, dest, retries, timeout), ATTEMPTS)


def spread(paths: DataFrame, tasks: int) -> DataFrame:
    """Deal ``paths`` over ``tasks`` tasks.  The hash keeps Spark from taking the
    partitions of an earlier step, which it may have merged into one."""
    return paths.repartition(tasks, F.xxhash64("path"))


def fetch_missing(manifest: DataFrame, base_url: str, dest: str, ledger: str,
                  days_per_commit: int = 7, **options) -> DataFrame:
    """Download the files of ``manifest`` (day, path) that ``ledger`` doesn't have yet.

    Takes the options of ``fetch_files``.  Attempts are added to the ledger
    after every few days' files, so a stopped run repeats those at most.
    Returns all attempts of the ledger; reading them downloads nothing."""
    spark = manifest.sparkSession
    days = sorted(r.day for r in manifest.select("day").distinct().collect())
    for at in range(0, len(days), days_per_commit):
        wanted = manifest.filter(F.col("day").isin(days[at:at + days_per_commit])).select("path").distinct()
        if path_exists(spark, ledger):
            fetched = read_ledger(spark, ledger).filter("http_status = 200").select("path").distinct()
            wanted = wanted.join(fetched, "path", "left_anti")
        fetch_files(wanted, base_url, dest, **options).write.mode("append").parquet(ledger)
    return read_ledger(spark, ledger)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    return spark.read.schema(ATTEMPTS).parquet(ledger)
