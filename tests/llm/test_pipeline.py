"""The corpus pipeline stage by stage, on real documents beside odd ones made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streamfold.llm import queries

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def docs(spark, sf_small):
    """Documents with a column named like a helper, some repeated, some null, empty or without letters."""
    rows = spark.read.parquet(f"{sf_small}/documents.parquet").withColumn("key", F.lit("own"))
    first = rows.where("length(text) > 500").orderBy("doc_id").limit(5)
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 ?!"), (-4, " \n")], "doc_id long, text string")
    copies = first.withColumn("doc_id", F.col("doc_id") + 1_000_000).withColumn("text", F.regexp_replace("text", " ", "  "))
    return (rows.unionByName(first).unionByName(copies)
            .unionByName(odd.withColumn("key", F.lit("odd")), allowMissingColumns=True))


@pytest.mark.parametrize("name", ["quality", "language", "exact copies", "near copies"])
def test_stages_keep_whole_documents(spark, docs, sf_small, name):
    kept = STAGES[name](spark, docs, sf_small)
    assert kept.columns == docs.columns
    assert 0 < kept.count() < docs.count()
    assert kept.exceptAll(docs).isEmpty()
    assert STAGES[name](spark, docs.limit(0), sf_small).count() == 0


def test_decisions_equal_those_of_the_operators(spark, docs, sf_small):
    known = STAGES["language"](spark, docs, sf_small)
    assert known.where("doc_id < 0").isEmpty()
    for name, groups in (("exact copies", queries.exact_copies), ("near copies", queries.near_copies)):
        kept = STAGES[name](spark, docs, sf_small)
        assert kept.where("doc_id >= 1000000").isEmpty()
        assert kept.count() == kept.select("doc_id").distinct().count()
        group = "keep_id" if name == "exact copies" else "component_id"
        firsts = groups(spark, sf_small).where(F.col("doc_id") == F.col(group)).select("doc_id")
        own = kept.where("doc_id >= 0").select("doc_id")
        # The odd rows may stand for documents without a word, so those are left out.
        worded = docs.where(F.col("text").rlike(r"\w")).select("doc_id")
        assert own.join(worded, "doc_id", "left_semi").exceptAll(firsts).isEmpty()
        assert firsts.join(worded, "doc_id", "left_semi").exceptAll(own).isEmpty()


def test_last_stage_packs_every_document(spark, docs, sf_small):
    packed = STAGES["packing"](spark, docs, sf_small)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("fill")).where("fill > 2048").isEmpty()
    assert STAGES["packing"](spark, docs.limit(0), sf_small).count() == 0
