"""History and upsert queries against their SQL statements, on two table sets."""

from __future__ import annotations

import pytest

from streamfold.plans import reviews as R
from streamfold.plans import table_runs as TR

QUERIES = {
    "latest_per_key": R.latest_per_key_query,
    "rank_versions": R.rank_versions_query,
    "scd1_upsert": R.scd1_upsert_query,
    "merge_update": R.merge_update_query,
    "merge_insert": R.merge_insert_query,
    "null_safe_upsert": R.null_safe_upsert_query,
    "guarded_upsert": R.guarded_upsert_query,
    "upsert_outcomes": R.upsert_outcomes_query,
    "current_state_diff": R.current_state_diff_query,
    "current_state_as_of": R.current_state_as_of_query,
    "likes_change_events": R.likes_change_events_query,
    "review_version_counts": R.review_version_counts_query,
    "review_edit_timeline": R.review_edit_timeline_query,
    "silver_row_validation": TR.silver_row_validation_query,
    "review_timestamp_normalize": R.review_timestamp_normalize_query,
}


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_load_delays_are_within_rank_bounds(spark, request, tables):
    import os
    from collections import defaultdict

    import pyarrow.parquet as pq
    from tests import payload_rules as rules
    tables_dir = request.getfixturevalue(tables)
    delays = defaultdict(list)
    for r in pq.read_table(os.path.join(tables_dir, "review_history.parquet")).to_pylist():
        when = rules.review_time(r["review_timestamp"])
        if when is not None:
            delays[r["current_timestamp"].date()].append((r["current_timestamp"] - when).total_seconds())
    got = {r.day: r for r in R.load_delay_profile_query(spark, tables_dir).collect()}
    assert set(got) == set(delays)
    for day, values in delays.items():
        row, n = got[day], len(values)
        assert row.rows == n and row.over_a_week == sum(v > 7 * 86_400 for v in values)
        for q, value in ((0.5, row.median_delay_seconds), (0.9, row.p90_delay_seconds)):
            assert any(abs(value - v) < 1e-6 for v in values)
            assert sum(v < value - 1e-6 for v in values) <= (q + 0.01) * n + 1
            assert sum(v <= value + 1e-6 for v in values) >= (q - 0.01) * n
