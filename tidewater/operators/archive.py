"""The hourly archive as files: requested periods, expected hourly files,
gaps in what was fetched, and decoding of raw JSON lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.periods import (
    period_first_day, period_is_valid, period_kind, period_last_day,
)
from tidewater.schemas import RAW_LINE


def hourly_path(day: Column, hour: Column) -> Column:
    """'YYYY-MM-DD/YYYY-MM-DD-H.json.gz' with the hour not padded."""
    d = F.date_format(day, "yyyy-MM-dd")
    return F.format_string("%s/%s-%d.json.gz", d, d, hour)


def validate_periods(requests: DataFrame, today: dt.date, reject_future: bool = False) -> DataFrame:
    """Each request with its period, whether it is valid and its kind."""
    return requests.select("request_id", "period",
                           period_is_valid("period", today, reject_future).alias("is_valid"),
                           period_kind("period", today, reject_future).alias("kind"))


def expand_days(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY")))


def expand_hours(days: DataFrame) -> DataFrame:
    """Add ``hour`` 0-23 and ``path`` to a frame with ``day``."""
    return (days.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
                .withColumn("path", hourly_path(F.col("day"), F.col("hour"))))


def archive_manifest(requests: DataFrame, today: dt.date, reject_future: bool = False) -> DataFrame:
    """The hourly files each valid request needs: one row per request, day
    and hour.  A month expands to every day of that calendar month."""
    valid = requests.filter(period_is_valid("period", today, reject_future))
    days = valid.select("request_id",
                        expand_days(period_first_day("period"), period_last_day("period"))
                        .alias("day"))
    return expand_hours(days).select("request_id", "day", "hour", "path")


def expected_hours(spark: SparkSession, first_day: str, last_day: str) -> DataFrame:
    """Every hourly file of the days first_day..last_day."""
    days = spark.range(1).select(
        expand_days(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")).alias("day"))
    return expand_hours(days)


def archive_gaps(expected: DataFrame, fetches: DataFrame) -> DataFrame:
    """Expected hourly files without a successful (HTTP 200) fetch."""
    fetched = fetches.filter(F.col("http_status") == 200).select("path")
    return expected.join(fetched, "path", "left_anti").select("day", "hour", "path")


def volume_check(expected: DataFrame, events: DataFrame) -> DataFrame:
    """Rows delivered in each expected hour next to the median of the other
    days with the same weekday and hour."""
    delivered = events.groupBy(F.col("archive_file").alias("path")).agg(F.count(F.lit(1)).alias("n"))
    hours = (expected.join(delivered, "path", "left")
                     .select("day", "hour", F.coalesce("n", F.lit(0)).alias("delivered_rows")))
    # A window holds one small row for each week.
    same = Window.partitionBy("hour", F.dayofweek("day"))
    others = F.filter(F.collect_list(F.struct("delivered_rows", "day")).over(same),
                      lambda other: other["day"] != F.col("day"))
    low, high = (F.get("others", F.expr(f"cast({i} as int)")) for i in
                 ("(size(others) - 1) div 2", "size(others) div 2"))
    return (hours.withColumn("others", F.sort_array(others)["delivered_rows"])
                 .withColumn("usual_rows", F.when(F.size("others") > 0, (low + high) / 2))
                 .select("day", "hour", "delivered_rows", "usual_rows",
                         (F.col("delivered_rows") / F.nullif("usual_rows", F.lit(0))).alias("ratio")))


def decode_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Decode JSON lines with the fixed event schema into a ``event`` struct and
    a ``decoded`` flag.

    Empty lines and lines that are not one complete JSON object are not
    decoded.  The parser stops at the end of the first value it meets, so a
    line is read as the first of two array items: anything after its object
    breaks the array or changes its length.

    The event comes out of ``explode`` (one row for each line), which the
    optimizer doesn't merge with later steps; otherwise it would repeat the
    parser for each field they use.
    """
    items = F.from_json(F.concat(F.lit("["), line_col, F.lit(",{}]")), f"array<{RAW_LINE}>")
    event = F.transform(F.array(items), lambda parsed: F.when(F.size(parsed) == 2, parsed[0]))
    return (lines.withColumn("event", F.explode(event))
                 .withColumn("event", F.col("event")
                             .withField("actor.id", F.col("event.actor.id").try_cast("bigint"))
                             .withField("repo.id", F.col("event.repo.id").try_cast("bigint")))
                 .withColumn("decoded", F.col("event").isNotNull()))


def decoded_events(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Decoded lines as nested events (id, type, actor, repo, payload,
    created_at) next to the ``keep`` columns."""
    d = decode_lines(lines).filter("decoded")
    return d.select(*keep, "event.id", "event.type", "event.actor", "event.repo",
                    "event.payload", "event.created_at")


def parse_archive_lines(lines: DataFrame) -> DataFrame:
    """One flat row per decodable line, with its file and line number."""
    ev = decoded_events(lines)
    return ev.select("file", "line_no", "id", "type", "created_at",
                     F.col("actor.id").alias("actor_id"),
                     F.col("actor.login").alias("actor_login"),
                     F.col("actor.display_login").alias("display_login"),
                     F.col("repo.id").alias("repo_id"),
                     F.col("repo.name").alias("repo_name"),
                     F.col("payload.action").alias("action"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that cannot be decoded, unchanged."""
    return decode_lines(lines).filter(~F.col("decoded")).select("file", "line_no", "line")


def fetch_retry_plan(fetches: DataFrame) -> DataFrame:
    """Hourly files that have failed attempts and no successful one: the
    files to download again, with their attempt count and last attempt."""
    per_path = fetches.groupBy("path").agg(
        F.count_if(F.col("http_status") == 200).alias("ok"),
        F.count(F.lit(1)).alias("attempts"),
        F.max("fetched_at").alias("last_attempt"),
        F.max_by("http_status", "fetched_at").alias("last_status"))
    return (per_path.filter(F.col("ok") == 0)
                    .select("path", "attempts", "last_attempt", "last_status"))
