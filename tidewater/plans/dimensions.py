"""Dimension and fact steps of a star load, run against the stored
dimensions of a folder (``actor_dim_prior``, ``repo_dim_prior``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import extract, warehouse
from tidewater.operators.keys import assign_keys, next_id
from tidewater.operators.skew import salted_join
from tidewater.sources.files import read_dictionary
from tidewater.sources.tables import activity_events, actor_dim_prior, repo_dim_prior


def _kept(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.kept_flat(activity_events(spark, base_dir), event_id=True)


def check_dimension_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule violations of the stored actor and repo dimensions."""
    return warehouse.check_dimension_constraints(actor_dim_prior(spark, base_dir),
                                                 repo_dim_prior(spark, base_dir))


def new_actor_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actor members in the events that the stored dimension never saw."""
    return warehouse.new_members(_kept(spark, base_dir), actor_dim_prior(spark, base_dir),
                                 warehouse.ACTOR_MEMBER)


def assign_repo_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """New repository members with keys after the largest stored key."""
    repos = repo_dim_prior(spark, base_dir)
    new = warehouse.new_members(_kept(spark, base_dir), repos, warehouse.REPO_MEMBER)
    return assign_keys(new, list(warehouse.REPO_MEMBER), next_id(repos))


def load_repo_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored repository dimension merged with the events' members."""
    repos = repo_dim_prior(spark, base_dir)
    merged = warehouse.load_dimension(repos, _kept(spark, base_dir), warehouse.REPO_MEMBER)
    merged = merged.select("id", "repo_id", "repo_name").checkpoint()
    warehouse.check_keys_unique(merged, warehouse.REPO_MEMBER, "repos")
    return merged


def load_actor_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert-only actor dimension: stored members plus the events' new ones."""
    members = warehouse.actor_members(actor_dim_prior(spark, base_dir))
    return warehouse.load_dimension(members, _kept(spark, base_dir), warehouse.ACTOR_MEMBER)


def load_event_dictionary(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """The type dictionary file loaded into an empty (event, id) dimension.

    ``path`` is a CSV file of one column; ``header`` says whether its first
    line is a header."""
    empty = spark.createDataFrame([], "id bigint, event string")
    return warehouse.load_dictionary(empty, read_dictionary(spark, path, header)).select("event", "id")


def resolve_repo_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each kept event with the stored key of its repository member, or null."""
    repos = repo_dim_prior(spark, base_dir).select(F.col("id").alias("repo_key"),
                                                   "repo_id", "repo_name")
    kept = _kept(spark, base_dir).select("event_id", "repo_id", "repo_name")
    joined = salted_join(kept, repos, ["repo_id", "repo_name"], "left")
    return joined.select("event_id", "repo_id", "repo_name", "repo_key")


def resolve_versioned_actor_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each kept event with the actor version valid on its UTC day."""
    kept = _kept(spark, base_dir).select("event_id", "actor_id", "actor_login", "time", "day")
    keyed = warehouse.resolve_versioned_actor_keys(kept, actor_dim_prior(spark, base_dir), "day")
    return keyed.select("event_id", "actor_id", "actor_login", "time", "actor_key")


def fact_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One fact per user, repository and second from one batch of all events."""
    loadable = extract.loadable(_kept(spark, base_dir))
    facts = warehouse.dedup_candidates(loadable)
    return facts.select("time", "actor_id", "actor_login", "repo_id", "repo_name",
                        F.col("type").alias("event"))
