"""Upserting a keyed source into a current-state table (type 1 slowly changing dimension).

``upsert`` returns the merged table as a DataFrame, so it works over any storage format and
leaves the write to the caller. It follows MERGE semantics: every target row whose key
matches a source row is replaced by that row (all columns, NULLs included) and restamped;
source rows matching nothing are inserted; unmatched target rows stay; nothing is deleted.

Plan shape: one full outer join of target and source. With ``few_changes`` it is a left outer
join instead (adaptive execution broadcasts a source that turns out small, so the large target
is not shuffled), plus an anti join of source against the target's key column only, for the
inserts. Rows with NULL keys never go through the keyed joins, so a pile of NULL keys cannot
skew a join partition: without ``null_safe`` they never match anything; with it they are joined
separately with the source's NULL-key row (one row when source keys are unique), a side small
enough for adaptive execution to broadcast once it has measured it.
"""

from __future__ import annotations

from collections.abc import Sequence
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.session import stamp_column


def _require_same_layout(target: DataFrame, source: DataFrame) -> None:
    t = {f.name: f.dataType for f in target.schema.fields}
    s = {f.name: f.dataType for f in source.schema.fields}
    if set(t) != set(s):
        raise ValueError(f"source and target columns differ: {sorted(set(t) ^ set(s))}")
    mismatched = [c for c in t if t[c] != s[c]]
    if mismatched:
        raise ValueError(f"source and target types differ for {mismatched}")


def _not_older(source_version: Column, target_version: Column) -> Column:
    """Source version at least the target's; NULL ranks below any value, two NULLs tie."""
    return (target_version.isNull()
            | (source_version.isNotNull() & (source_version >= target_version)))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], *,
           update: bool = True, insert: bool = True, null_safe: bool = False,
           newer_by: str | Sequence[str] | None = None,
           stamp_col: str | None = "current_timestamp",
           at: datetime | None = None, few_changes: bool = False) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys`` and return the whole resulting table.

    ``source`` must have unique keys (apply ``latest`` first) and the same columns and types
    as ``target``; the result keeps the target's column order.

    - ``update=False`` leaves matched target rows as they are; ``insert=False`` drops new keys.
    - ``null_safe=True`` makes NULL keys match each other; by default NULL never matches, so
      target rows with NULL keys stay and the source's NULL-key row is inserted besides.
    - ``newer_by`` names a version column (or several, compared in order): a matched row is
      replaced only when the source version is at least the target's (NULL lowest), so
      replays of old rows never regress the table.
    - Replaced and inserted rows get ``stamp_col`` set to ``at`` (processing time when None).
    - ``few_changes`` picks the plan for a source far smaller than the target; the result is
      the same.
    """
    if not keys:
        raise ValueError("at least one key column is required")
    _require_same_layout(target, source)
    cols = target.columns
    source = source.select(*cols)
    stamp = stamp_column(at)

    def stamped() -> list[Column]:
        """The source columns with the stamp column set to the load time."""
        return [stamp.alias(c) if c == stamp_col else F.col(c).alias(c) for c in cols]

    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()

    t_keyed, t_null = target.where(has_key), target.where(~has_key)
    s_keyed, s_null = source.where(has_key), source.where(~has_key)

    def merge_part(t: DataFrame, s: DataFrame, at_once: bool) -> DataFrame:
        tt = t.select(*[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("t__hit"))
        ss = s.select(*[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("s__hit"))
        if null_safe:
            cond = [tt[f"t_{k}"].eqNullSafe(ss[f"s_{k}"]) for k in keys]
        else:
            cond = [tt[f"t_{k}"] == ss[f"s_{k}"] for k in keys]
        joined = tt.join(ss, cond, "full" if at_once else "left") if update else None
        take_source = F.col("s__hit").isNotNull()
        if newer_by:
            version = [newer_by] if isinstance(newer_by, str) else list(newer_by)
            if len(version) == 1:
                s_ver, t_ver = F.col(f"s_{version[0]}"), F.col(f"t_{version[0]}")
            else:
                # Structs compare field by field, a NULL field below any value.
                s_ver = F.struct(*[F.col(f"s_{c}") for c in version])
                t_ver = F.struct(*[F.col(f"t_{c}") for c in version])
            take_source = take_source & (F.col("t__hit").isNull() | _not_older(s_ver, t_ver))
        kept = []
        for c in cols:
            new_value = stamp if c == stamp_col else F.col(f"s_{c}")
            kept.append(F.when(take_source, new_value).otherwise(F.col(f"t_{c}")).alias(c))
        # Without updates the target stays as it is and needs no join.
        merged = joined.select(*kept) if update else t
        if not insert or at_once:
            return merged
        # Distinct keys: rows that share a key (many may share NULL) reach the join as one.
        t_keys = t.select(*[F.col(k).alias(f"t_{k}") for k in keys]).distinct()
        if null_safe:
            anti = [s[k].eqNullSafe(t_keys[f"t_{k}"]) for k in keys]
        else:
            anti = [s[k] == t_keys[f"t_{k}"] for k in keys]
        new_rows = s.join(t_keys, anti, "left_anti").select(*stamped())
        return merged.unionByName(new_rows)

    keyed = merge_part(t_keyed, s_keyed, at_once=update and insert and not few_changes)
    if null_safe:
        nulls = merge_part(t_null, s_null, at_once=False)
    else:
        nulls = t_null
        if insert:
            nulls = nulls.unionByName(s_null.select(*stamped()))
    return keyed.unionByName(nulls)


def merge_into_table(source: DataFrame, table: str, keys: Sequence[str], *,
                     update: bool = True, insert: bool = True, null_safe: bool = False,
                     newer_by: str | None = None, stamp_col: str | None = "current_timestamp",
                     at: datetime | None = None) -> None:
    """Apply the same upsert in place with SQL ``MERGE`` on a table whose format supports
    row-level changes (Delta, Iceberg), named as the catalog knows it (for a Delta path,
    ``delta.`/path```). Only changed files are rewritten; the rules match ``upsert``.
    """
    if not keys:
        raise ValueError("at least one key column is required")
    spark = source.sparkSession
    view = f"merge_source_{uuid.uuid4().hex}"
    source.createOrReplaceTempView(view)

    def q(name: str) -> str:
        return "`" + name.replace("`", "``") + "`"

    equal = "<=>" if null_safe else "="
    match = " AND ".join(f"t.{q(k)} {equal} s.{q(k)}" for k in keys)
    if at is None:
        stamp = "current_timestamp()"
    else:
        stamp_at = at if at.tzinfo else at.replace(tzinfo=timezone.utc)
        micros = (stamp_at - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
        stamp = f"timestamp_micros({micros})"
    values = {c: stamp if c == stamp_col else f"s.{q(c)}" for c in source.columns}
    clauses = []
    if update:
        guard = ""
        if newer_by:
            v = q(newer_by)
            guard = f" AND (t.{v} IS NULL OR (s.{v} IS NOT NULL AND s.{v} >= t.{v}))"
        sets = ", ".join(f"t.{q(c)} = {e}" for c, e in values.items())
        clauses.append(f"WHEN MATCHED{guard} THEN UPDATE SET {sets}")
    if insert:
        names = ", ".join(q(c) for c in values)
        clauses.append(f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({', '.join(values.values())})")
    try:
        spark.sql(f"MERGE INTO {table} AS t USING {view} AS s ON {match} " + " ".join(clauses))
    finally:
        spark.catalog.dropTempView(view)


def merge_outcomes(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   name: str = "outcome") -> DataFrame:
    """For every non-NULL key in either table: 'kept' (target only), 'inserted' (source only)
    or 'updated' (both), as ``upsert`` would act."""
    t = target.where(_all_set(keys)).select(*keys).distinct().withColumn("_in_t", F.lit(True))
    s = source.where(_all_set(keys)).select(*keys).distinct().withColumn("_in_s", F.lit(True))
    both = t.join(s, list(keys), "full")
    outcome = (F.when(F.col("_in_s").isNull(), "kept")
               .when(F.col("_in_t").isNull(), "inserted")
               .otherwise("updated"))
    return both.select(*keys, outcome.alias(name))


def _all_set(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def compare_states(old: DataFrame, new: DataFrame, keys: Sequence[str],
                   compared: Sequence[str], name: str = "change") -> DataFrame:
    """Classify every non-NULL key of two states: 'only_old', 'only_new', 'same' or 'changed'.

    ``new`` has one row per key. A key is 'same' when every old row of it equals the new row on
    the ``compared`` columns, NULL equal to NULL.
    """
    o = old.where(_all_set(keys)).select(*keys, *[F.col(c).alias(f"o_{c}") for c in compared])
    n = new.where(_all_set(keys)).select(*keys, *[F.col(c).alias(f"n_{c}") for c in compared],
                                         F.lit(True).alias("_in_new"))
    joined = o.withColumn("_in_old", F.lit(True)).join(n, list(keys), "full")
    equal = F.lit(True)
    for c in compared:
        equal = equal & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    per_key = joined.groupBy(*keys).agg(
        F.max(F.col("_in_old").isNotNull()).alias("_has_old"),
        F.max(F.col("_in_new").isNotNull()).alias("_has_new"),
        F.min(equal).alias("_all_equal"))
    change = (F.when(~F.col("_has_new"), "only_old")
              .when(~F.col("_has_old"), "only_new")
              .when(F.col("_all_equal"), "same")
              .otherwise("changed"))
    return per_key.select(*keys, change.alias(name))
