"""Expressions over archive events: time, periods and the kept filter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.schemas import FORK, ISSUES, OPENED, PULL_REQUEST

def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(created_at: str | Column = "created_at") -> Column:
    """ISO-8601 UTC text ('YYYY-MM-DDTHH:MM:SSZ' or '...+00:00') as a
    timestamp; null otherwise.

    The shape is checked with length and fixed positions, then the text is
    cast, which uses Spark's built-in timestamp parser (faster than a
    pattern-based formatter) and reads the zone from the text, so the result
    does not depend on the session time zone."""
    c = _col(created_at)
    n = F.length(c)
    shape = ((F.substring(c, 11, 1) == F.lit("T"))
             & (((n == 20) & c.endswith("Z")) | ((n == 25) & c.endswith("+00:00"))))
    return F.when(shape, c.try_cast("timestamp"))


def event_day(time: str | Column = "time") -> Column:
    return F.to_date(_col(time))


def week_start(time: str | Column = "time") -> Column:
    """Monday of the UTC week."""
    return F.to_date(F.date_trunc("week", _col(time)))


def month_start(time: str | Column = "time") -> Column:
    return F.trunc(F.to_date(_col(time)), "month")


def month_text(created_at: str | Column = "created_at") -> Column:
    """'YYYY-MM', the month as the document reports use it."""
    return F.substring(_col(created_at), 1, 7)


def day_text(created_at: str | Column = "created_at") -> Column:
    return F.substring(_col(created_at), 1, 10)


def kept_condition(type_col: str | Column = "type",
                   action: str | Column = "payload.action") -> Column:
    """Forks, and PRs or issues whose action is exactly 'opened', as a filter.

    Null when the type or action is null, which a filter drops.  Built only
    from comparisons, IN and OR, so Parquet can evaluate it in the scan."""
    t, a = _col(type_col), _col(action)
    return (t == F.lit(FORK)) | (t.isin(PULL_REQUEST, ISSUES) & (a == F.lit(OPENED)))


def is_kept(type_col: str | Column = "type", action: str | Column = "payload.action") -> Column:
    """``kept_condition`` as a flag that is never null."""
    return F.coalesce(kept_condition(type_col, action), F.lit(False))


def is_loadable(*cols: str) -> Column:
    """True when every key of a star fact is present."""
    names = cols or ("time", "actor_id", "actor_login", "repo_id", "repo_name")
    cond = F.lit(True)
    for name in names:
        cond = cond & F.col(name).isNotNull()
    return cond


_FILE = r"(\d{4}-\d{2}-\d{2})/\d{4}-\d{2}-\d{2}-(\d{1,2})\.json\.gz$"


def archive_path(uri: Column) -> Column:
    """``YYYY-MM-DD/<file>`` of an hourly file's full URI; other URIs stay as they are."""
    return F.coalesce(F.nullif(F.regexp_extract(uri, r"(\d{4}-\d{2}-\d{2}/[^/]+)$", 1), F.lit("")),
                      uri)


def file_day(archive_file: str | Column = "archive_file") -> Column:
    """UTC day named by an hourly archive path ``YYYY-MM-DD/YYYY-MM-DD-H.json.gz``."""
    return F.try_to_date(F.regexp_extract(_col(archive_file), r"^(\d{4}-\d{2}-\d{2})/", 1),
                         "yyyy-MM-dd")


def file_hour(archive_file: str | Column = "archive_file") -> Column:
    """Start of the UTC hour named by an hourly archive path."""
    f = _col(archive_file)
    day = F.regexp_extract(f, _FILE, 1)
    hour = F.regexp_extract(f, _FILE, 2)
    return F.try_to_timestamp(F.concat_ws(" ", day, F.lpad(hour, 2, "0")), F.lit("yyyy-MM-dd HH"))


def row_hash(*cols: str | Column) -> Column:
    """MD5 of the columns' values, null-safe and unambiguous (each value is
    length-prefixed), for detecting changed rows between loads."""
    parts = []
    for c in cols:
        v = _col(c).cast("string")
        parts.append(F.coalesce(F.concat(F.length(v).cast("string"), F.lit(":"), v), F.lit("-")))
    return F.md5(F.concat_ws("|", *parts))
