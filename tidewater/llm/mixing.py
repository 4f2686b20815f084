"""Mixing sources to target token counts by entropy balancing.

Each source gets a word target.  Among all rates between 0 and ``MAX_COPIES``
that meet the targets, entropy balancing takes those closest to an even
sample.  Its dual is convex with one multiplier a source, and tilts a
document's rate exponentially by its length::

    rate = MAX_COPIES / (1 + exp(-multiplier * words / mean words))

Newton steps find the multipliers.  Each step is one distributed aggregation
over a histogram of document lengths, which is far smaller than the corpus.
The rates are then rounded into whole copies for groups of equally long
documents.  The rounding error is carried through all groups of a source,
largest documents first, so that the error left at the end is that of the
shortest ones.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import corpus_table, stored, text_or_empty

MAX_COPIES = 2
TOTAL_SHARE = 1.5
WEIGHTS = (3, 1, 2)
WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 12
# Equally long documents of a source are dealt into groups of about this many.
ROUNDING_GROUP = 500


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size in words of every document (null text: 0)."""
    return docs.select("doc_id", "source",
                       F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint").alias("size"))


def source_targets(sizes: DataFrame, share: float = TOTAL_SHARE,
                   weights: tuple[int, ...] = WEIGHTS, cap: float = MAX_COPIES) -> DataFrame:
    """Split ``share`` of all words over the sources by weight.

    Sources take the weights in turn, in code point order with null last.  A
    target stops at ``cap`` times the source's own words, and what it can't
    take is shared again among the others by weight.  Sorted by the level at
    which they fill up, the full sources come first; all others get their
    weight times one common level.  One row a source: source, source_size,
    documents, target.
    """
    by_source = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                             F.count(F.lit(1)).alias("documents")))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn, F.lit(len(weights))))
    fills_at = F.col("source_size") * cap / F.col("weight")
    order = Window.orderBy(fills_at, F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (by_source.withColumn("weight", weight)
            .withColumn("level", (F.sum("source_size").over(everything) * share
                                  - F.coalesce(F.sum("source_size").over(earlier), F.lit(0)) * cap)
                        / F.sum("weight").over(rest))
            # The first source that doesn't fill up sets the level for the rest.
            .withColumn("level", F.min(F.when(F.col("level") <= fills_at, F.struct(
                F.row_number().over(order).alias("at"), "level"))).over(everything)["level"])
            .select("source", "source_size", "documents",
                    F.least(F.col("source_size") * float(cap),
                            F.coalesce(F.col("level") * F.col("weight"),
                                       F.col("source_size") * float(cap))).alias("target")))


def balance(lengths: DataFrame, targets: DataFrame, steps: int = NEWTON_STEPS) -> DataFrame:
    """``targets`` with the mean document size and the multiplier of each source.

    ``lengths`` has the number n of documents for each source and size.
    """
    mean = F.col("source_size") / F.col("documents")
    state = stored(targets.select(
        "source", "source_size", "documents", "target", mean.alias("mean"),
        F.lit(0.0).alias("multiplier"), F.lit(-40.0).alias("low"), F.lit(40.0).alias("high")),
        "mix-state")
    for _ in range(steps):
        state = stored(_newton_step(state, lengths), "mix-state")
    return state


def _newton_step(state: DataFrame, lengths: DataFrame) -> DataFrame:
    """One step for every source, kept between the bounds found so far."""
    x = F.col("size") / F.col("s.mean")
    tilt = 1 / (1 + F.exp(-F.col("s.multiplier") * x))
    sums = (lengths.alias("l").join(state.alias("s"), F.expr("l.source <=> s.source"))
                   .groupBy("s.source")
                   .agg(F.sum(F.col("n") * x * MAX_COPIES * tilt).alias("value"),
                        F.sum(F.col("n") * x * x * MAX_COPIES * tilt * (1 - tilt)).alias("slope")))
    over = F.col("value") - F.col("target") / F.col("mean")
    low = F.when(over < 0, F.col("multiplier")).otherwise(F.col("low"))
    high = F.when(over > 0, F.col("multiplier")).otherwise(F.col("high"))
    step = F.col("multiplier") - F.try_divide(over, F.col("slope"))
    inside = (F.col("step") > F.col("low")) & (F.col("step") < F.col("high"))
    return (state.alias("s").join(sums.alias("v"), F.expr("s.source <=> v.source"), "left")
                 .select("s.source", "source_size", "documents", "target", "mean", "multiplier",
                         F.coalesce(low, F.col("low")).alias("low"),
                         F.coalesce(high, F.col("high")).alias("high"), step.alias("step"))
                 .withColumn("multiplier", F.when(inside, F.col("step"))
                             .otherwise((F.col("low") + F.col("high")) / 2))
                 .drop("step"))


def _round_source(groups: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for each group of a source's documents, largest first."""
    groups = groups.sort_values(["size", "part"], ascending=[False, True])
    size, n = groups["size"].tolist(), groups["n"].tolist()
    granted, owed = [], 0.0
    for words, documents, rate in zip(size, n, groups["rate"]):
        owed += words * documents * rate
        granted.append(min(MAX_COPIES * documents, max(0, round(owed / words))) if words else 0)
        owed -= granted[-1] * words
    return groups.assign(granted=granted).drop(columns="rate")


def mix_sources(docs: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """How many copies of every document (doc_id, text, source) the mix takes.

    ``targets`` has source, source_size, documents and target, as from
    ``source_targets``, which is the default.  Returns doc_id, source, size,
    source_size, target, copies and taken (copies times size).  Documents
    without words get no copies.  Null is a source of its own; repeated
    rows are counted and rounded one by one.  Reruns give the same copies.
    """
    sizes = stored(document_sizes(docs), "mix-sizes")
    lengths = stored(sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mix-lengths")
    balanced = balance(lengths, source_targets(sizes) if targets is None else targets)

    common = lengths.filter(F.col("n") > ROUNDING_GROUP)
    part = F.pmod(F.xxhash64("d.doc_id"), F.ceil(F.col("l.n") / ROUNDING_GROUP))
    place = F.row_number().over(Window.partitionBy("source", "size", "part")
                                      .orderBy(F.xxhash64("doc_id"), "doc_id"))
    dealt = (sizes.alias("d").join(common.alias("l"),
                                   F.expr("d.source <=> l.source and d.size = l.size"), "left")
                  .select("d.*", F.coalesce(part, F.lit(0)).alias("part")))

    tilt = 1 / (1 + F.exp(-F.col("b.multiplier") * F.col("size") / F.col("b.mean")))
    full = F.col("b.target") >= F.col("b.source_size") * MAX_COPIES
    groups = (dealt.groupBy("source", "size", "part").agg(F.count(F.lit(1)).alias("n")).alias("g")
                   .join(balanced.alias("b"), F.expr("g.source <=> b.source"))
                   .select("g.*", "b.source_size", "b.target",
                           F.when(full, float(MAX_COPIES)).otherwise(MAX_COPIES * tilt).alias("rate")))
    rounded = stored(groups.groupBy("source").applyInPandas(
        _round_source, "source string, size bigint, part bigint, n bigint, source_size bigint, "
                       "target double, granted bigint"), "mix-copies")

    # Every document of a group gets its even share, and the first ones what is left.
    copies = (F.floor(F.col("granted") / F.col("n"))
              + (F.col("place") <= F.col("granted") % F.col("n")).cast("bigint"))
    return (dealt.withColumn("place", place).alias("d")
                 .join(rounded.alias("r"), F.expr("d.source <=> r.source and d.size = r.size "
                                                  "and d.part = r.part"))
                 .select("d.doc_id", "d.source", "d.size", "source_size", "target",
                         copies.alias("copies"))
                 .withColumn("taken", F.col("copies") * F.col("size")))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of each document."""
    return (mix_sources(corpus_table(spark, base_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "copies"))


def documents_of_mix(docs: DataFrame) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, all columns kept.

    Rows that agree in doc_id, source and size get the same number of copies.
    """
    keys = ["doc_id", "source", "size"]
    copies = mix_sources(docs).filter("copies > 0").groupBy(*keys).agg(F.max("copies").alias("copies"))
    # The whole row in one column, so that its names can't clash with ours.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source",
                       F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint").alias("size"))
    return (rows.join(copies, rows["doc_id"].eqNullSafe(copies["doc_id"])
                      & rows["source"].eqNullSafe(copies["source"]) & (rows["size"] == copies["size"]))
                .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
                .select("row.*"))
