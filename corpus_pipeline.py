"""From raw documents to packed training sequences.

Toxic documents go, then exact copies and near copies; the rest is mixed to
target weights and packed.  Each stage is written before the next one starts,
so a run restarted with the same ``out_dir`` goes on after the last stage that ended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import exact_dedup, mixing, near_duplicates, packing, toxicity
from tidewater.llm.tables import corpus_table
from tidewater.session import new_run_dir
from tidewater.sources.paths import list_names, path_exists


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    field = toxicity.train_on_labels(docs, corpus_table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, field)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.documents_of_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``.

    Each attempt at a stage has a folder of its own below ``out_dir`` (by default a new
    one), and a stage with a complete attempt isn't repeated.
    """
    root = out_dir or new_run_dir(spark, "pipeline")
    docs = corpus_table(spark, sf_dir, "documents")
    for place, (name, stage) in enumerate(STAGES):
        folder = f"{root}/{place}-{name.replace(' ', '-')}"
        attempts = list_names(spark, folder) if path_exists(spark, folder) else []
        path = next((f"{folder}/{a}" for a in sorted(attempts) if path_exists(spark, f"{folder}/{a}/_SUCCESS")), None)
        if not path:
            path = f"{folder}/{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
