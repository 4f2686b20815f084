"""The corpus pipeline as a whole, on made-up stages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_restart_goes_on_after_the_last_finished_stage(spark, tmp_path, monkeypatch):
    spark.range(6).select(F.col("id").alias("doc_id")).write.parquet(str(tmp_path / "documents.parquet"))
    ran = []

    def halve(spark, docs, base):
        ran.append("halve")
        return docs.filter("doc_id % 2 = 0")

    def fail_once(spark, docs, base):
        ran.append("fail once")
        if ran.count("fail once") == 1:
            return docs.select(F.raise_error(F.lit("stopped")).alias("doc_id"))
        return docs.filter("doc_id > 0")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("halve", halve), ("fail once", fail_once)])
    out = str(tmp_path / "out")
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), out)
    for _ in range(2):
        assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path), out).collect()) == [2, 4]
    assert ran == ["halve", "fail once", "fail once"]
