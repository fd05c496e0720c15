"""Rendezvous shards: proportions, moves when a shard is added, gapless slots, written folders."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from streamfold.llm import queries
from streamfold.llm.shards import assign_shards, number_rows, winning_shard, write_shards
from streamfold.session import new_workspace


def test_every_document_gets_a_shard_and_slot(spark, odd_dir):
    docs = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = queries.document_shards(spark, odd_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    slots = {}
    for row in rows:
        raw = docs[row.doc_id].encode()
        assert (row.size, row.text_crc32, row.law) == (len(raw) + 16, zlib.crc32(raw), "key")
        assert 0 <= row.shard < 40 and row.grown_shard in (row.shard, 40)
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(taken) == list(range(len(taken))) for taken in slots.values())


def test_shards_follow_weights_and_few_rows_move(spark):
    keys = spark.range(40_000).select(F.col("id").cast("string").alias("key"))
    found = keys.select(winning_shard(F.col("key"), [1, 2, 1]).alias("three"),
                        winning_shard(F.col("key"), [1, 2, 1, 4]).alias("four"),
                        winning_shard(F.col("key"), [1, 2]).alias("two"))
    shares = {row.three: row["count"] / 40_000 for row in found.groupBy("three").count().collect()}
    assert shares == pytest.approx({0: 0.25, 1: 0.5, 2: 0.25}, abs=0.01)
    assert found.where("four <> three AND four <> 3 OR two <> three AND three <> 2").isEmpty()
    assert found.where("four = 3").count() == pytest.approx(20_000, rel=0.03)
    with pytest.raises(ValueError):
        winning_shard(F.col("key"), [1, 0])


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(None, f"t{n}", 1) for n in range(50)] + [(7, "same", 2)] * 30 + [(8, None, 3), (9, "é" * 1000, 4)],
        "doc_id int, text string, shard int").repartition(5)
    rows = assign_shards(docs, [1.0] * 4).collect()
    assert len(rows) == 82
    assert len({row.shard for row in rows if row.doc_id == 7}) == 1
    assert len({row.shard for row in rows if row.doc_id is None}) == 4
    assert {row.doc_id: row.size for row in rows if row.doc_id in (8, 9)} == {8: 0, 9: 2000}
    assert len({(row.shard, row.slot) for row in rows}) == 82
    assert assign_shards(docs.limit(0), [1.0]).count() == 0


def test_numbers_have_no_gaps_when_one_group_is_large(spark):
    rows = spark.range(0, 5000, 1, 7).select("id", F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 50).alias("g"))
    numbered = number_rows(rows, "g", "n").groupBy("g").agg(
        F.min("n").alias("low"), F.max("n").alias("high"), F.countDistinct("n").alias("distinct"), F.count("n").alias("rows"))
    assert numbered.where("low <> 0 OR high <> rows - 1 OR distinct <> rows").isEmpty()


def test_written_shards_hold_whole_rows(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    path = f"{new_workspace(spark, 'shards')}/out"
    write_shards(docs, path, [1.0] * 3)
    back = spark.read.parquet(path)
    assert back.select("shard").distinct().count() == 3
    assert back.select(docs.columns).exceptAll(docs).isEmpty() and back.count() == docs.count()
    with pytest.raises(ValueError):
        write_shards(back, f"{path}2", [1.0])
