"""Which repositories share the most contributors.

Comparing all repositories of an account with each other costs the square of its
activity.  Three facts about the best ``k`` partners avoid that and keep the result exact:

* Repositories with the same contributors have the same partners, so each set of
  contributors is compared once.
* Of the partners that share one account only, the smallest sets win.  Each account
  therefore offers its few smallest sets to all the others.
* Other partners share two accounts or more.  Seen from their least busy shared account,
  both sets must hold enough accounts that are as busy to beat the partners already found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.extract import keep_activity
from tidewater.operators.skew import salted_join
from tidewater.session import new_run_dir
from tidewater.sources.files import materialize


def contributors(raw: DataFrame) -> DataFrame:
    """Distinct (repo_id, actor_id) of forks, opened pull requests and issues, without bots."""
    bot = F.coalesce(F.col("actor.login").endswith("[bot]"), F.lit(False))
    return (keep_activity(raw).filter(~bot)
            .select(F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("actor_id"))
            .dropna().distinct())


def related_repos(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` repositories whose contributors overlap most with each one's own.

    Similarity is the number of shared accounts divided by that of all accounts of both;
    ties go to the smaller repo_id.  Repositories that share nobody have no row.
    """
    pairs = _kept(contributors(raw), "contributors")
    members, sets = _contributor_sets(pairs)
    postings = _kept(_postings(pairs, sets), "postings")
    # One more than asked for, because a repository is a member of its own set.
    first = members.withColumn("place", F.row_number().over(Window.partitionBy("set_id").orderBy("repo_id"))) \
                   .filter(F.col("place") <= k + 1).select(F.col("set_id").alias("other"),
                                                           F.col("repo_id").alias("related_repo_id"))
    own = sets.select("set_id", F.col("set_id").alias("other"), F.col("size").alias("shared"),
                      F.lit(1.0).alias("similarity"))

    offered = _kept(_offered(postings, k + 1), "offered")
    found = _kept(_compared(offered, postings), "found")
    best = _best(found.unionByName(own), first, k + 1)
    to_beat = best.groupBy("set_id").agg(
        F.when(F.count(F.lit(1)) > k, F.min("similarity")).otherwise(0.0).alias("to_beat"))
    closer = _closer(postings, _kept(to_beat, "to-beat")).join(offered, ["small", "large"], "left_anti")
    found = found.unionByName(_compared(_kept(closer, "closer"), postings))

    best = _best(found.unionByName(own), first, k + 1)
    ranked = Window.partitionBy("repo_id").orderBy(F.col("similarity").desc(), "related_repo_id")
    return (members.select("repo_id", "set_id").join(best, "set_id")
                   .filter(F.col("repo_id") != F.col("related_repo_id"))
                   .withColumn("rn", F.row_number().over(ranked)).filter(F.col("rn") <= k)
                   .select("repo_id", "rn", "related_repo_id", F.col("shared").alias("shared_contributors"),
                           "similarity"))


def _kept(df: DataFrame, step: str) -> DataFrame:
    return materialize(df, new_run_dir(df.sparkSession, f"related-{step}"))


def _contributor_sets(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repositories with their set of contributors, and the sets, named by their smallest repo_id.

    Equal sets are told by their size and 128 bits of hashes, which combine before the shuffle.
    """
    marks = ["size", "mark", "mark2"]
    repos = _kept(pairs.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("actor_id")).alias("mark"),
        F.bit_xor(F.xxhash64("actor_id", F.lit("second"))).alias("mark2")), "repos")
    sets = _kept(repos.groupBy(*marks).agg(F.min("repo_id").alias("set_id")), "sets")
    return _kept(salted_join(repos, sets, marks, "inner").select("repo_id", "set_id"), "members"), sets


def _postings(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Each account of each set: set_id, actor_id, size, and ``reach``.

    ``reach`` is how many accounts of the set are at least as busy, by powers of two.
    """
    rows = _kept(pairs.withColumnRenamed("repo_id", "set_id").join(sets.select("set_id", "size"), "set_id"), "sets-by-account")
    busy = rows.groupBy("actor_id").agg(F.floor(F.log2(F.count(F.lit(1)))).alias("level"))
    rows = _kept(salted_join(rows, busy, ["actor_id"], "inner"), "levels")
    busier = Window.partitionBy("set_id").orderBy(F.col("level").desc())
    reach = (rows.groupBy("set_id", "level").agg(F.count(F.lit(1)).alias("n"))
                 .select("set_id", "level", F.sum("n").over(busier).alias("reach")))
    return salted_join(rows, reach, ["set_id", "level"], "inner").drop("level")


def _pair(a: str, b: str) -> list[Column]:
    """Both sides of a pair as ``small`` and ``large``, the set with fewer accounts first."""
    sides = [F.struct(F.col(f"{side}.size").alias("size"), F.col(f"{side}.set_id").alias("id")) for side in (a, b)]
    return [F.least(*sides).alias("small"), F.greatest(*sides).alias("large")]


def _offered(postings: DataFrame, most: int) -> DataFrame:
    """Every set paired with the ``most`` smallest sets of each of its accounts."""
    order = Window.partitionBy("actor_id").orderBy("size", "set_id")
    smallest = postings.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most)
    return (postings.alias("a").join(smallest.alias("b"), "actor_id")
                    .filter("a.set_id != b.set_id").select(*_pair("a", "b")).distinct())


def _closer(postings: DataFrame, to_beat: DataFrame) -> DataFrame:
    """Pairs that may share two accounts or more and reach a set's similarity to beat.

    The bound is tested once for all sets of an account with equal size and reach.
    """
    several = postings.filter("reach > 1")
    kinds = several.select("actor_id", "size", "reach").distinct()
    # Different sets of one size differ in an account.
    shared = F.least("a.reach", "k.reach", F.when(F.col("a.size") == F.col("k.size"), F.col("a.size") - 1))
    able = (several.join(to_beat, "set_id").alias("a").join(kinds.alias("k"), "actor_id")
                   .filter((shared > 1) & (shared / (F.col("a.size") + F.col("k.size") - shared) >= F.col("to_beat")))
                   .select("actor_id", F.struct("a.set_id", "a.size").alias("a"),
                           F.col("k.size").alias("size"), F.col("k.reach").alias("reach")))
    return (able.join(several.withColumn("b", F.struct("set_id", "size")), ["actor_id", "size", "reach"])
                .filter("a.set_id != b.set_id").select(*_pair("a", "b")).distinct())


def _compared(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """Shared accounts and similarity of ``pairs``, a row for each direction.

    The accounts of the smaller set are looked up in the larger one.
    """
    accounts = postings.select("set_id", "actor_id")
    shared = (pairs.join(accounts.alias("s"), F.col("small.id") == F.col("s.set_id"))
                   .select("small", "large", "actor_id", F.col("large.id").alias("set_id"))
                   .join(accounts, ["set_id", "actor_id"])
                   .groupBy("small", "large").agg(F.count(F.lit(1)).alias("shared")))
    similarity = F.col("shared") / (F.col("small.size") + F.col("large.size") - F.col("shared"))
    ways = F.array(*[F.struct(F.col(f"{a}.id").alias("set_id"), F.col(f"{b}.id").alias("other"))
                     for a, b in (("small", "large"), ("large", "small"))])
    return (shared.select(F.explode(ways).alias("way"), "shared", similarity.alias("similarity"))
                  .select("way.*", "shared", "similarity"))


def _best(found: DataFrame, first: DataFrame, most: int) -> DataFrame:
    """The ``most`` repositories closest to each set."""
    order = Window.partitionBy("set_id").orderBy(F.col("similarity").desc(), "related_repo_id")
    return (found.join(first, "other").withColumn("place", F.row_number().over(order))
                 .filter(F.col("place") <= most).drop("place", "other"))
