"""Filtering and flattening of nested archive events.

``raw`` below is any DataFrame with the archive's nested columns (``id``,
``type``, ``actor``, ``repo``, ``payload``, ``created_at``), read from the
decoded table or decoded from JSON lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.events import (
    event_day, event_time, is_loadable, kept_condition, month_start, month_text,
)
from tidewater.schemas import FORK, ISSUES, PULL_REQUEST

STAR_KEYS = ("actor_id", "actor_login", "repo_id", "repo_name", "time")


def keep_activity(raw: DataFrame) -> DataFrame:
    """Forks, opened PRs and opened issues; the filter reaches the Parquet scan."""
    return raw.filter(kept_condition("type", "payload.action"))


def flatten(raw: DataFrame, *, display_login: bool = False, event_id: bool = False,
            extra: tuple[str, ...] = ()) -> DataFrame:
    """Lift nested ids and names to flat columns.

    Columns: [event_id], created_at, actor_id, actor_login, [display_login],
    repo_id, repo_name, type, then ``extra`` columns as they are.
    """
    cols = []
    if event_id:
        cols.append(F.col("id").alias("event_id"))
    cols += [
        F.col("created_at"),
        F.col("actor.id").alias("actor_id"),
        F.col("actor.login").alias("actor_login"),
    ]
    if display_login:
        cols.append(F.col("actor.display_login").alias("display_login"))
    cols += [
        F.col("repo.id").alias("repo_id"),
        F.col("repo.name").alias("repo_name"),
        F.col("type"),
    ]
    cols += [F.col(c) for c in extra]
    return raw.select(*cols)


def with_time(flat: DataFrame) -> DataFrame:
    """Add ``time`` (UTC timestamp, null when unparseable), ``day`` and ``month``."""
    return (flat.withColumn("time", event_time("created_at"))
                .withColumns({"day": event_day("time"), "month": month_start("time")}))


def kept_flat(raw: DataFrame, *, display_login: bool = False, event_id: bool = False,
              extra: tuple[str, ...] = ()) -> DataFrame:
    """Kept events, flattened, with time, day and month."""
    return with_time(flatten(keep_activity(raw), display_login=display_login,
                             event_id=event_id, extra=extra))


def flat_extract(raw: DataFrame) -> DataFrame:
    """Kept events as event_id, type, created_at, time, day, month and the four
    actor and repo columns; one row per kept row."""
    flat = kept_flat(raw, event_id=True)
    return flat.select("event_id", "type", "created_at", "time", "day", "month",
                       "actor_id", "actor_login", "repo_id", "repo_name")


def loadable(flat: DataFrame) -> DataFrame:
    """Rows a star load accepts: time, actor id and login, repo id and name set."""
    return flat.filter(is_loadable(*STAR_KEYS))


def set_aside(flat: DataFrame) -> DataFrame:
    """Rows a star load refuses because a key or the time is missing."""
    return flat.filter(~is_loadable(*STAR_KEYS))


def with_type_markers(flat: DataFrame) -> DataFrame:
    """pull_request, issue_request, fork_request: 1 for the row's type, else null."""
    t = F.col("type")
    return flat.withColumns({
        "pull_request": F.when(t == PULL_REQUEST, F.lit(1)),
        "issue_request": F.when(t == ISSUES, F.lit(1)),
        "fork_request": F.when(t == FORK, F.lit(1)),
    })


def with_type_indicators(flat: DataFrame) -> DataFrame:
    """pr, issue, fork: 1 for the row's type, else 0."""
    t = F.col("type")
    return flat.withColumns({
        "pr": F.when(t == PULL_REQUEST, 1).otherwise(0),
        "issue": F.when(t == ISSUES, 1).otherwise(0),
        "fork": F.when(t == FORK, 1).otherwise(0),
    })


def stringify_ids(flat: DataFrame) -> DataFrame:
    """Natural ids as decimal text, the document collection's form."""
    return flat.withColumns({"actor_id": F.col("actor_id").cast("string"),
                             "repo_id": F.col("repo_id").cast("string")})


def documents(raw: DataFrame) -> DataFrame:
    """Kept events as flat documents with text ids."""
    return stringify_ids(flatten(keep_activity(raw))).select(
        "created_at", "actor_id", "actor_login", "repo_id", "repo_name", "type")


def with_month_text(flat: DataFrame) -> DataFrame:
    return flat.withColumn("month", month_text("created_at"))


def on_archive_day(raw: DataFrame, day: str) -> DataFrame:
    """Rows delivered in the hourly files of one archive day (late rows included)."""
    return raw.filter(F.col("archive_file").startswith(f"{day}/"))
