"""Star-schema loading: insert-only dimensions, a versioned actor
dimension, key resolution, fact append and fact de-duplication, and the
table rules checked before writing.

Dimensions: ``actors`` (id, actor_id, actor_login[, display_login, dwh_start,
dwh_end]), ``repos`` (id, repo_id, repo_name), ``events_dict`` (id, event).
Facts: id, actor_key, repo_key, event_type_key, time.  A member of the actor
dimension is (actor_id, actor_login); of the repo dimension (repo_id,
repo_name).  Natural values compare exactly, and null never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.keys import assign_keys, next_id
from tidewater.operators.skew import hot_keys, salted_join
from tidewater.schemas import OPEN_END

ACTOR_MEMBER = ("actor_id", "actor_login")
REPO_MEMBER = ("repo_id", "repo_name")
FACT_NATURAL = ("actor_id", "actor_login", "repo_id", "repo_name", "time")


def _all_present(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def new_members(candidates: DataFrame, dim: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Distinct non-null key tuples of ``candidates`` that ``dim`` lacks."""
    seen = candidates.select(*keys).filter(_all_present(keys)).distinct()
    return seen.join(dim.select(*keys), list(keys), "left_anti")


def load_dimension(dim: DataFrame, candidates: DataFrame, keys: tuple[str, ...],
                   first_id: int = 1, ordered: bool = True) -> DataFrame:
    """Insert-only merge: stored rows unchanged, unseen members appended with
    ids after the largest stored id, numbered in key order (or, with
    ``ordered=False``, dense and unique in hash-bucket order)."""
    new = new_members(candidates, dim, keys)
    keyed = assign_keys(new, list(keys), next_id(dim, first=first_id), ordered=ordered)
    cols = [F.col(c) if c in keyed.columns else F.lit(None).cast(dim.schema[c].dataType).alias(c)
            for c in dim.columns]
    return dim.unionByName(keyed.select(*cols))


def actor_members(versions: DataFrame) -> DataFrame:
    """One row per member of a versioned actor dimension, with its smallest id."""
    return versions.groupBy(*ACTOR_MEMBER).agg(F.min("id").alias("id")) \
                   .select("id", *ACTOR_MEMBER)


def load_dictionary(dictionary: DataFrame, names: DataFrame, first_id: int = 1) -> DataFrame:
    """Insert unseen type names into the (id, event) dictionary.  New names
    are numbered by hash bucket, so no single ordered window is needed."""
    cand = names.select(F.col(names.columns[0]).alias("event"))
    return load_dimension(dictionary, cand, ("event",), first_id, ordered=False)


# ---------------------------------------------------------------- versions

def batch_display_values(batch: DataFrame) -> DataFrame:
    """Per member and load date, the display login of the event with the
    greatest (created_at, display_login)."""
    present = batch.filter(_all_present(ACTOR_MEMBER))
    latest = F.max(F.struct("created_at", "display_login"))
    return (present.groupBy(*ACTOR_MEMBER, "load_date")
                   .agg(latest.getField("display_login").alias("value")))


def apply_versions(dim: DataFrame, batch: DataFrame, first_id: int | None = None) -> DataFrame:
    """Load one or more daily batches, in load-date order, into a versioned
    actor dimension that tracks ``display_login``.

    ``batch`` has actor_id, actor_login, display_login, created_at and
    load_date.  Per member and load date the batch value is compared,
    null-safely, with the open version (dwh_end 9999-12-31): a change closes
    it at the load date and opens [load date, 9999-12-31); a member without an
    open version gets one; when the open version began on the load date its
    value is replaced in place.  Load dates before a member's open version are
    ignored, so a replayed day changes nothing.  Several load dates at once
    give the same result as loading them one by one, because the versions are
    the runs of equal values in each member's sequence of days.

    Returns the whole next dimension; stored rows keep their ids.  New ones are
    numbered from ``first_id``, which a caller with a part of the dimension
    must give, or after the largest id of ``dim``.
    """
    open_end = F.lit(OPEN_END).cast("date")
    values = batch_display_values(batch)
    opens = (dim.filter(F.col("dwh_end") == open_end)
                .groupBy(*ACTOR_MEMBER)
                .agg(F.max(F.struct("dwh_start", "id", "display_login")).alias("o"))
                .select(*ACTOR_MEMBER, F.col("o.id").alias("open_id"),
                        F.col("o.dwh_start").alias("open_start"),
                        F.col("o.display_login").alias("open_value")))
    j = values.join(opens, list(ACTOR_MEMBER), "left")
    j = j.filter(F.col("open_start").isNull() | (F.col("load_date") >= F.col("open_start")))
    same_day = F.col("load_date") == F.col("open_start")
    replaced = j.filter(same_day).select(*ACTOR_MEMBER, F.col("value").alias("replacement"),
                                         F.lit(True).alias("replace"))
    later = j.filter(F.col("open_start").isNull() | ~same_day).select(
        *ACTOR_MEMBER, F.col("load_date").alias("start"), "value",
        F.lit(None).cast("bigint").alias("vid"), F.lit(False).alias("prior"))
    touched = j.select(*ACTOR_MEMBER).distinct()
    prior = (opens.join(touched, list(ACTOR_MEMBER), "left_semi")
                  .join(replaced, list(ACTOR_MEMBER), "left")
                  .select(*ACTOR_MEMBER, F.col("open_start").alias("start"),
                          F.when(F.col("replace"), F.col("replacement"))
                           .otherwise(F.col("open_value")).alias("value"),
                          F.col("open_id").alias("vid"), F.lit(True).alias("prior")))
    seq = prior.unionByName(later)
    # A member's sequence holds at most its open version plus one row per load
    # date, so these windows stay small even for the busiest account.
    w = Window.partitionBy(*ACTOR_MEMBER).orderBy("start")
    starts_version = (F.col("prior") | (F.row_number().over(w) == 1)
                      | ~F.col("value").eqNullSafe(F.lag("value").over(w)))
    versions = seq.withColumn("keep", starts_version).filter("keep")
    versions = versions.withColumn(
        "dwh_end", F.coalesce(F.lead("start").over(w), open_end))
    versions = versions.select(F.col("vid").alias("id"), *ACTOR_MEMBER,
                               F.col("value").alias("display_login"),
                               F.col("start").alias("dwh_start"), "dwh_end", "prior")
    updated = versions.filter("prior").drop("prior")
    fresh = versions.filter(~F.col("prior")).drop("prior", "id")
    fresh = assign_keys(fresh, [*ACTOR_MEMBER, "dwh_start"], first_id or next_id(dim), ordered=False)
    untouched = dim.join(updated.select("id"), "id", "left_anti")
    return untouched.unionByName(updated).unionByName(fresh.select(*dim.columns))


def resolve_versioned_actor_keys(events: DataFrame, versions: DataFrame,
                                 as_of: str = "day") -> DataFrame:
    """Add ``actor_key``: the version of the event's member whose
    [dwh_start, dwh_end) holds the date ``as_of``; the latest start and then
    the highest id win; null when none.

    The interval match runs on the distinct (member, date) pairs of the
    events, then joins back on equality, so the range condition never meets
    the full event volume.
    """
    wanted = (events.select(*ACTOR_MEMBER, F.col(as_of).alias("_as_of"))
                    .filter(_all_present((*ACTOR_MEMBER, "_as_of"))).distinct())
    v = versions.select(F.col("id").alias("_vid"), *ACTOR_MEMBER, "dwh_start", "dwh_end")
    matched = (wanted.join(v, list(ACTOR_MEMBER))
                     .filter((F.col("dwh_start") <= F.col("_as_of"))
                             & (F.col("_as_of") < F.col("dwh_end")))
                     .groupBy(*ACTOR_MEMBER, "_as_of")
                     .agg(F.max(F.struct("dwh_start", "_vid")).getField("_vid").alias("actor_key")))
    return salted_join(events.withColumn("_as_of", F.col(as_of)), matched,
                       [*ACTOR_MEMBER, "_as_of"], "left").drop("_as_of")


# ---------------------------------------------------------------- facts

def resolve_keys(flat: DataFrame, actors: DataFrame, repos: DataFrame,
                 types: DataFrame) -> DataFrame:
    """Add actor_key, repo_key and event_type_key by equality on the members
    and the type name; a miss gives a null key.  The type dictionary is tiny
    and broadcast; the dimensions are shuffled (they grow with the data), with
    hot members salted."""
    a = actors.select(F.col("id").alias("actor_key"), *ACTOR_MEMBER)
    r = repos.select(F.col("id").alias("repo_key"), *REPO_MEMBER)
    t = types.select(F.col("id").alias("event_type_key"), F.col("event").alias("type"))
    hot_repos = hot_keys(flat, list(REPO_MEMBER))
    with_actor = salted_join(flat, a, list(ACTOR_MEMBER), "left")
    with_repo = salted_join(with_actor, r, list(REPO_MEMBER), "left", hot=hot_repos)
    return with_repo.join(F.broadcast(t), "type", "left")


def dedup_candidates(flat: DataFrame, batch_col: str | None = None) -> DataFrame:
    """One candidate fact per (actor_id, actor_login, repo_id, repo_name, time):
    from the earliest batch, then the lowest type name."""
    order = [batch_col, "type"] if batch_col else ["type"]
    best = F.min(F.struct(*order))
    out = flat.groupBy(*FACT_NATURAL).agg(best.alias("_best"))
    cols = [F.col(f"_best.{c}").alias(c) for c in order]
    return out.select(*FACT_NATURAL, *cols)


def star_join(fact: DataFrame, actors: DataFrame, repos: DataFrame,
              types: DataFrame, keep: tuple[str, ...] = (),
              repo_columns: dict[str, str] | None = None) -> DataFrame:
    """Facts with the members' natural values and the type name as ``event``; then the
    facts' columns ``keep`` and those of the repository under new names."""
    extra = repo_columns or {}
    a = actors.select(F.col("id").alias("actor_key"), *ACTOR_MEMBER)
    r = repos.select(F.col("id").alias("repo_key"), *REPO_MEMBER,
                     *[F.col(column).alias(name) for column, name in extra.items()])
    t = types.select(F.col("id").alias("event_type_key"), "event")
    hot_repos = hot_keys(fact, ["repo_key"])
    members = salted_join(salted_join(fact, a, ["actor_key"], "inner"), r, ["repo_key"], "inner",
                          hot=hot_repos)
    return (members.join(F.broadcast(t), "event_type_key")
                .select("time", *ACTOR_MEMBER, *REPO_MEMBER, "event", *keep, *extra.values()))


# ---------------------------------------------------------------- rules

def _rule(df: DataFrame, table: str, rule: str, violations: Column) -> DataFrame:
    """A one-row frame (table_name, rule, violations) from an aggregate."""
    return df.agg(violations.cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations")


def _repeated(df: DataFrame, keys) -> DataFrame:
    """Key values on more than one row, one row each."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") > 1))


def check_dimension_constraints(actors: DataFrame, repos: DataFrame) -> DataFrame:
    """Violations of the not-null, unique and versioning rules per table and
    rule; every rule is listed, zero or not."""
    open_end = F.lit(OPEN_END).cast("date")
    count = F.count(F.lit(1))
    out = []
    for table, df, member in (("actors", actors, ACTOR_MEMBER), ("repos", repos, REPO_MEMBER)):
        out.append(_rule(df, table, "id_not_null", F.count_if(F.col("id").isNull())))
        out.append(_rule(_repeated(df.filter(F.col("id").isNotNull()), ["id"]),
                         table, "id_unique", count))
        out.append(_rule(df, table, "member_not_null", F.count_if(~_all_present(member))))
    out.append(_rule(_repeated(repos, list(REPO_MEMBER)), "repos", "member_unique", count))
    out.append(_rule(_repeated(actors, [*ACTOR_MEMBER, "dwh_start"]), "actors",
                     "version_unique", count))
    opens = (actors.filter(F.col("dwh_end") == open_end)
                   .groupBy(*ACTOR_MEMBER).agg(count.alias("n")))
    out.append(_rule(opens, "actors", "open_unique", F.count_if(F.col("n") >= 2)))
    per_account = actors.groupBy("actor_id").agg(
        F.count_if(F.col("dwh_end") == open_end).alias("n"))
    out.append(_rule(per_account, "actors", "account_open", F.count_if(F.col("n") == 0)))
    # Overlap: with a member's versions sorted by start, a version starting
    # before the largest end seen so far intersects an earlier one.  Windows
    # hold one member's few versions.
    w = (Window.partitionBy(*ACTOR_MEMBER).orderBy("dwh_start", "dwh_end")
               .rowsBetween(Window.unboundedPreceding, -1))
    overlapping = (actors.withColumn("prev_end", F.max("dwh_end").over(w))
                         .groupBy(*ACTOR_MEMBER)
                         .agg(F.count_if(F.col("dwh_start") < F.col("prev_end")).alias("n"))
                         .filter(F.col("n") > 0))
    out.append(_rule(overlapping, "actors", "no_overlap", count))
    out.append(_rule(actors, "actors", "valid_interval",
                     F.count_if(~F.coalesce(F.col("dwh_end") > F.col("dwh_start"), F.lit(False)))))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


def actor_version_violations(actors: DataFrame) -> DataFrame:
    """The versioning rules a load must keep, in two passes over the table:
    rows per id, and per member its versions in start order.  One row with a
    count per rule."""
    open_end = F.lit(OPEN_END).cast("date")
    w = (Window.partitionBy(*ACTOR_MEMBER).orderBy("dwh_start", "dwh_end")
               .rowsBetween(Window.unboundedPreceding, -1))
    per_member = (actors.withColumn("prev_end", F.max("dwh_end").over(w))
                        .groupBy(*ACTOR_MEMBER)
                        .agg(F.count_if(F.col("dwh_end") == open_end).alias("opens"),
                             F.count_if(F.col("dwh_start") < F.col("prev_end")).alias("overlaps"),
                             (F.count(F.lit(1)) - F.count_distinct("dwh_start")).alias("dup_starts"),
                             F.count_if(F.col("id").isNull()).alias("null_ids"),
                             F.count_if(~F.coalesce(F.col("dwh_end") > F.col("dwh_start"),
                                                    F.lit(False))).alias("bad_intervals")))
    member_rules = per_member.agg(
        F.sum("null_ids").alias("id_not_null"),
        F.count_if(F.col("actor_id").isNull() | F.col("actor_login").isNull()).alias("member_not_null"),
        F.count_if(F.col("dup_starts") > 0).alias("version_unique"),
        F.count_if(F.col("opens") >= 2).alias("open_unique"),
        F.count_if(F.col("overlaps") > 0).alias("no_overlap"),
        F.sum("bad_intervals").alias("valid_interval"))
    repeated_ids = _repeated(actors.filter(F.col("id").isNotNull()), ["id"]).agg(
        F.count(F.lit(1)).alias("id_unique"))
    return member_rules.unionByName(repeated_ids, allowMissingColumns=True)


def check_keys_unique(df: DataFrame, keys: tuple[str, ...], table: str) -> None:
    """Raise if ``keys`` or ``id`` repeat or are null; run before writing."""
    bad = df.agg(
        F.count_if(F.col("id").isNull()).alias("null_id"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("ids"),
        F.count_distinct(*keys).alias("members"),
        F.count_if(~_all_present(keys)).alias("null_member")).first()
    if bad.null_id or bad.null_member or bad.ids != bad.rows or bad.members != bad.rows:
        raise ValueError(f"{table}: ids or members are null or repeat ({bad.asDict()})")
