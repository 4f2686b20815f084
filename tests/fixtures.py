"""Small hand-written archive events for edge cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.schemas import ACTOR, REPO

RAW_WITH_FILE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("actor", ACTOR),
    T.StructField("repo", REPO),
    T.StructField("payload", T.StructType([T.StructField("action", T.StringType())])),
    T.StructField("created_at", T.StringType()),
    T.StructField("archive_file", T.StringType()),
])

# Twelve events made up for the tests: leap day, same-second pair, closed PR,
# a repeated fork with an exact duplicate, a push, a new month with a
# display-login change and a repository rename, a Sunday login rename, a
# Monday tie, a null action.
EDGE_ROWS = [
    ("1", "2024-02-29T10:00:00Z", "PullRequestEvent", "opened", 1, "ann", "Ann", 10, "o/a"),
    ("2", "2024-02-29T10:00:00Z", "IssuesEvent", "opened", 1, "ann", "Ann", 10, "o/a"),
    ("3", "2024-02-29T11:00:00Z", "PullRequestEvent", "closed", 1, "ann", "Ann", 10, "o/a"),
    ("4", "2024-02-29T12:00:00Z", "ForkEvent", None, 2, "bob", "Bob", 10, "o/a"),
    ("5", "2024-02-29T13:00:00Z", "ForkEvent", None, 2, "bob", "Bob", 10, "o/a"),
    ("5", "2024-02-29T13:00:00Z", "ForkEvent", None, 2, "bob", "Bob", 10, "o/a"),
    ("7", "2024-02-29T23:59:59Z", "PushEvent", None, 3, "cy", "Cy", 11, "o/b"),
    ("8", "2024-03-01T00:00:00Z", "PullRequestEvent", "opened", 1, "ann", "ANN", 10, "o/a-v2"),
    ("9", "2024-03-03T23:59:59Z", "IssuesEvent", "opened", 2, "bobby", "Bobby", 11, "o/b"),
    ("10", "2024-03-04T00:00:00Z", "PullRequestEvent", "opened", 10, "dee", "Dee", 11, "o/b"),
    ("11", "2024-03-04T00:00:00Z", "PullRequestEvent", "opened", 9, "eve", "Eve", 11, "o/b"),
    ("12", "2024-03-04T01:00:00Z", "IssuesEvent", None, 9, "eve", "Eve", 11, "o/b"),
]


def hourly_file(created_at: str) -> str:
    day, hour = created_at[:10], int(created_at[11:13])
    return f"{day}/{day}-{hour}.json.gz"


def raw_events(spark: SparkSession, rows=EDGE_ROWS) -> DataFrame:
    """Rows (id, created_at, type, action, actor id, login, display login,
    repo id, repo name) as nested archive events delivered on time."""
    data = [(i, t, (aid, login, disp), (rid, name), (action,), ts, hourly_file(ts) if ts else "x")
            for i, ts, t, action, aid, login, disp, rid, name in rows]
    return spark.createDataFrame(data, RAW_WITH_FILE)
