"""Upsert rules: default, null-safe, version-guarded, update-only and insert-only."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamfold.operators.merge import compare_states, merge_outcomes, upsert
from streamfold.operators.versions import latest
from streamfold.session import utc
from tests.compare import plan_text

SCHEMA = "k string, ver int, v string, stamp timestamp"
AT = utc(2024, 7, 20)
T0 = utc(2024, 1, 1)
# Made-up target and source tables; one case per key.
TARGET = [("a", 1, "keep", T0), ("b", 1, "old", T0), ("c", 9, "newer", T0), ("e", 1, "filled", T0),
          (None, 1, "t-null", T0)]
SOURCE = [("b", 2, "new", T0), ("c", 3, "stale", T0), ("d", 1, "added", T0), ("e", 2, None, T0),
          (None, 2, "s-null", T0)]


def _run(spark, **kw):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame(SOURCE, SCHEMA)
    out = upsert(t, s, ["k"], stamp_col="stamp", at=AT, **kw)
    assert out.columns == t.columns
    return sorted(((r.k, r.ver, r.v, r.stamp == AT.replace(tzinfo=None)) for r in out.collect()),
                  key=str)


def test_default_rule(spark):
    assert _run(spark) == sorted([
        ("a", 1, "keep", False), ("b", 2, "new", True), ("c", 3, "stale", True),
        ("d", 1, "added", True), ("e", 2, None, True), (None, 1, "t-null", False),
        (None, 2, "s-null", True)], key=str)


def test_null_safe(spark):
    assert _run(spark, null_safe=True) == sorted([
        ("a", 1, "keep", False), ("b", 2, "new", True), ("c", 3, "stale", True),
        ("d", 1, "added", True), ("e", 2, None, True), (None, 2, "s-null", True)], key=str)


def test_null_safe_and_guarded(spark):
    assert _run(spark, null_safe=True, newer_by="ver") == sorted([
        ("a", 1, "keep", False), ("b", 2, "new", True), ("c", 9, "newer", False),
        ("d", 1, "added", True), ("e", 2, None, True), (None, 2, "s-null", True)], key=str)


def test_update_only_and_insert_only(spark):
    assert len(_run(spark, insert=False)) == len(TARGET)
    inserted = _run(spark, update=False)
    assert ("b", 1, "old", False) in inserted and ("d", 1, "added", True) in inserted


def test_a_full_upsert_joins_once_and_few_changes_keep_the_target_in_place(spark):
    t, s = spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(SOURCE, SCHEMA)

    def joins(**kw) -> int:
        plan = plan_text(upsert(t, s, ["k"], stamp_col="stamp", at=AT, **kw))
        return len(re.findall(r"^\(\d+\) \w*Join", plan, re.MULTILINE))

    assert joins() == joins(insert=False) == joins(update=False) == 1
    assert joins(few_changes=True) == 2
    for rule in ({}, {"null_safe": True, "newer_by": "ver"}):
        assert _run(spark, few_changes=True, **rule) == _run(spark, **rule)


def test_every_matching_target_row_is_replaced(spark):
    t = spark.createDataFrame(TARGET + [("b", 0, "dup", T0), (None, 0, "t-null-2", T0)], SCHEMA)
    s = spark.createDataFrame(SOURCE, SCHEMA)
    out = upsert(t, s, ["k"], null_safe=True, stamp_col="stamp", at=AT).collect()
    assert sorted(r.v for r in out if r.k == "b") == ["new", "new"]
    assert sorted(r.v for r in out if r.k is None) == ["s-null", "s-null"]


def test_layout_must_match(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    with pytest.raises(ValueError):
        upsert(t, t.drop("v"), ["k"])
    with pytest.raises(ValueError):
        upsert(t, t, [])


def test_outcomes_and_diff(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame(SOURCE, SCHEMA)
    outcomes = {r.k: r.outcome for r in merge_outcomes(t, s, ["k"]).collect()}
    assert outcomes == {"a": "kept", "b": "updated", "c": "updated", "d": "inserted", "e": "updated"}
    same = spark.createDataFrame([("a", 1, "keep", AT)], SCHEMA)
    diff = {r.k: r.change for r in compare_states(t, s.unionByName(same), ["k"], ["ver", "v"]).collect()}
    assert diff == {"a": "same", "b": "changed", "c": "changed", "d": "only_new", "e": "changed"}


# Made-up versioned rows: key (NULL included), version (NULL included), unique sequence.
VERSIONED = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(0, 5)),
              st.integers(0, 10**6)),
    min_size=1, max_size=25, unique_by=lambda r: r[2])


@settings(max_examples=12, deadline=None, derandomize=True)
@given(VERSIONED, st.integers(1, 4), st.randoms(use_true_random=False))
def test_guarded_upserts_of_any_split_equal_latest_of_the_whole(spark, rows, parts, rnd):
    rows = list(rows)
    rnd.shuffle(rows)
    schema = "k string, ver int, seq int"
    state = spark.createDataFrame([], schema)
    for i in range(parts):
        chunk = spark.createDataFrame(rows[i::parts], schema)
        newest = latest(chunk, ["k"], ["ver", "seq"])
        state = upsert(state, newest, ["k"], null_safe=True, newer_by=["ver", "seq"], stamp_col=None)
        state = spark.createDataFrame(state.collect(), schema)
    whole = latest(spark.createDataFrame(rows, schema), ["k"], ["ver", "seq"])
    assert sorted(state.collect(), key=str) == sorted(whole.collect(), key=str)


def test_merge_into_needs_a_table_that_supports_it(spark):
    from pyspark.errors import PySparkException
    from streamfold.operators.merge import merge_into_table
    s = spark.createDataFrame(SOURCE, SCHEMA)
    s.limit(0).write.mode("overwrite").saveAsTable("merge_target_plain")
    try:
        for kwargs in ({}, {"null_safe": True, "newer_by": "ver", "at": AT}, {"insert": False}):
            with pytest.raises(PySparkException) as failure:
                merge_into_table(s, "merge_target_plain", ["k"], stamp_col="stamp", **kwargs)
            message = str(failure.value)
            assert "PARSE_SYNTAX_ERROR" not in message and "MERGE" in message.upper()
        assert not [t for t in spark.catalog.listTables() if t.name.startswith("merge_source_")]
    finally:
        spark.sql("DROP TABLE IF EXISTS merge_target_plain")


def test_upsert_over_events(spark, sf_small):
    from pyspark.sql import functions as F
    events = spark.read.parquet(f"{sf_small}/events.parquet")
    mid = F.lit("2024-01-16").cast("timestamp_ntz")
    # Users split by id so that some keys are only kept, some updated and some inserted.
    target = latest(events.where((F.col("ts") < mid) & (F.col("user_id") % 3 != 0)), ["user_id"], ["ts", "event_id"])
    source = latest(events.where((F.col("ts") >= mid) & (F.col("user_id") % 3 != 1)), ["user_id"], ["ts", "event_id"])
    merged = upsert(target, source, ["user_id"], stamp_col=None)
    outcomes = merge_outcomes(target, source, ["user_id"])
    counts = {r.outcome: r["count"] for r in outcomes.groupBy("outcome").count().collect()}
    assert merged.count() == outcomes.count() == sum(counts.values())
    assert counts == {"kept": 50, "updated": 50, "inserted": 50}
    assert merged.agg(F.sum("event_id")).first()[0] == 1226384
    kept_or_new = (target.join(source.select("user_id"), "user_id", "left_anti")
                   .select(*target.columns).unionByName(source))
    assert sorted(merged.collect()) == sorted(kept_or_new.collect())
