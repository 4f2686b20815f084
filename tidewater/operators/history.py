"""Identity history: logins of accounts, names of repositories, display
logins over time, and logins shared by several accounts.

``events`` below is a flat frame of all event types with ``event_id`` and
``time`` (see ``extract.flatten`` and ``extract.with_time``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.events import month_start


def _seen(events: DataFrame, key: str, name: str, count_name: str) -> DataFrame:
    present = events.filter(F.col(key).isNotNull() & F.col(name).isNotNull()
                            & F.col("time").isNotNull())
    # Copies of an event share its id: one row per (member, id) first, then
    # per member, instead of a distinct aggregate.
    per_event = present.groupBy(key, name, "event_id").agg(
        F.min("time").alias("first_seen"), F.max("time").alias("last_seen"))
    members = per_event.groupBy(key, name).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count(F.lit(1)).alias("events"))
    # One row per member, so each id's window holds only its few names.
    per_id = Window.partitionBy(key)
    return members.withColumn(count_name, F.count(F.lit(1)).over(per_id))


def login_history(events: DataFrame) -> DataFrame:
    """Every (actor_id, actor_login) with first and last time seen, distinct
    events, and how many logins the account used overall."""
    return _seen(events, "actor_id", "actor_login", "logins_of_account")


def repo_name_history(events: DataFrame) -> DataFrame:
    """Every (repo_id, repo_name) with first and last time seen, distinct
    events, and how many names the repository had overall."""
    return _seen(events, "repo_id", "repo_name", "names_of_repo")


def shared_logins_monthly(events: DataFrame) -> DataFrame:
    """Logins used by two or more account ids within a UTC month."""
    present = events.filter(F.col("actor_id").isNotNull() & F.col("actor_login").isNotNull()
                            & F.col("time").isNotNull())
    return (present.select(month_start("time").alias("month"), "actor_login", "actor_id")
                   .distinct()
                   .groupBy("month", "actor_login")
                   .agg(F.count(F.lit(1)).alias("accounts"))
                   .filter(F.col("accounts") >= 2))


def display_values(kept: DataFrame) -> DataFrame:
    """Per member and UTC day, the display login of the event with the greatest
    (created_at, display_login)."""
    present = kept.filter(F.col("actor_id").isNotNull() & F.col("actor_login").isNotNull()
                          & F.col("time").isNotNull())
    latest = F.max(F.struct("created_at", "display_login"))
    return (present.groupBy("actor_id", "actor_login", "day")
                   .agg(latest.getField("display_login").alias("display_login")))


def display_login_changes(kept: DataFrame) -> DataFrame:
    """Member days whose display login differs (null-safely) from the member's
    previous active day."""
    values = display_values(kept)
    # Partitions hold one member's active days, at most one row per day.
    w = Window.partitionBy("actor_id", "actor_login").orderBy("day")
    with_prev = values.withColumns({
        "previous_display": F.lag("display_login").over(w),
        "is_first": F.row_number().over(w) == 1,
    })
    changed = ~F.col("is_first") & ~F.col("display_login").eqNullSafe(F.col("previous_display"))
    return with_prev.filter(changed).select("actor_id", "actor_login", "day",
                                            "previous_display", "display_login")


def repo_renames(events: DataFrame) -> DataFrame:
    """Each change of a repository's name: the previous name, the new name
    and when the new name was first seen.  Names are ordered by first
    appearance per repository id (a handful per repository)."""
    names = (events.filter(F.col("repo_id").isNotNull() & F.col("repo_name").isNotNull()
                           & F.col("time").isNotNull())
                   .groupBy("repo_id", "repo_name").agg(F.min("time").alias("first_seen")))
    w = Window.partitionBy("repo_id").orderBy("first_seen", "repo_name")
    return (names.withColumn("previous_name", F.lag("repo_name").over(w))
                 .filter(F.col("previous_name").isNotNull())
                 .select("repo_id", "previous_name", "repo_name", "first_seen"))
