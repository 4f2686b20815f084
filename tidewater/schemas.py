"""Schemas of the archive and of the tables the jobs write."""

from pyspark.sql import types as T

# The event types a load keeps and the action that marks a PR or issue as
# opened.  StarEvent is part of the type dictionary but never kept.
PULL_REQUEST = "PullRequestEvent"
ISSUES = "IssuesEvent"
FORK = "ForkEvent"
KEPT_TYPES = (PULL_REQUEST, ISSUES, FORK)
OPENED = "opened"

# Open end of a version in a versioned dimension.
OPEN_END = "9999-12-31"

ACTOR = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("login", T.StringType()),
    T.StructField("display_login", T.StringType()),
])

REPO = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

PAYLOAD = T.StructType([T.StructField("action", T.StringType())])

# One archive event as a JSON object.  Only these fields are read; unknown
# keys (url, org, public, other payload fields) are ignored, so a file that
# lacks payload still resolves.
RAW_EVENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("actor", ACTOR),
    T.StructField("repo", REPO),
    T.StructField("payload", PAYLOAD),
    T.StructField("created_at", T.StringType()),
])

# Stored archive events: the same fields and the hourly file they came in.
STORED_EVENT = T.StructType([*RAW_EVENT, T.StructField("archive_file", T.StringType())])

# RAW_EVENT with ids as text, as lines are decoded before their ids are cast: a
# wrongly typed id is then null and doesn't spoil its line.
RAW_LINE = ("struct<id:string,type:string,actor:struct<id:string,login:string,display_login:string>,"
            "repo:struct<id:string,name:string>,payload:struct<action:string>,created_at:string>")

# Flat event columns shared by extracts and loads.
FLAT_COLUMNS = ("created_at", "actor_id", "actor_login", "repo_id", "repo_name", "type")

DOCUMENT = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("actor_id", T.StringType()),
    T.StructField("actor_login", T.StringType()),
    T.StructField("repo_id", T.StringType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("type", T.StringType()),
])
