"""Each report or job against its DuckDB statement, on the small scale and the odd tables
(nulls, repeated rows and repeated keys)."""

import pytest

from compare import data_dir, duck, rows_of_duck, rows_of_spark, same_rows
from tremor.plans import (
    aftershocks,
    analyst,
    backfill_log,
    drift,
    feed,
    history,
    intake,
    merge,
    model,
    profile,
    reconcile,
)

READS = [
    (analyst.daily_totals_weighted_depth, analyst.DAILY_TOTALS_WEIGHTED_DEPTH_SQL),
    (analyst.bucket_mix, analyst.BUCKET_MIX_SQL),
    (analyst.daily_event_series, analyst.DAILY_EVENT_SERIES_SQL),
    (analyst.rolling_7row_events, analyst.ROLLING_7ROW_EVENTS_SQL),
    (model.daily_report_from_raw, model.DAILY_REPORT_FROM_RAW_SQL),
    (model.bucket_mix_from_raw, model.BUCKET_MIX_FROM_RAW_SQL),
    (model.daily_mag_buckets, model.DAILY_MAG_BUCKETS_SQL),
    (model.rollup_all_days, model.ROLLUP_ALL_DAYS_SQL),
    (model.mag_bucket_labels, model.MAG_BUCKET_LABELS_SQL),
    (model.model_window_delete, model.MODEL_WINDOW_DELETE_SQL),
    (model.model_drift_report, model.MODEL_DRIFT_REPORT_SQL),
    (profile.partition_row_counts, profile.PARTITION_ROW_COUNTS_SQL),
    (profile.duplicate_key_audit, profile.DUPLICATE_KEY_AUDIT_SQL),
    (profile.table_row_counts, profile.TABLE_ROW_COUNTS_SQL),
    (profile.date_pruned_scan, profile.DATE_PRUNED_SCAN_SQL),
    (profile.time_ordered_page, profile.TIME_ORDERED_PAGE_SQL),
    (intake.feature_flatten, intake.FEATURE_FLATTEN_SQL),
    (intake.feature_validation_quarantine, intake.FEATURE_VALIDATION_QUARANTINE_SQL),
    (intake.scope_date_filter, intake.SCOPE_DATE_FILTER_SQL),
    (intake.scope_magnitude_filter, intake.SCOPE_MAGNITUDE_FILTER_SQL),
    (intake.scope_bbox_filter, intake.SCOPE_BBOX_FILTER_SQL),
    (intake.scope_default_filter, intake.SCOPE_DEFAULT_FILTER_SQL),
    (intake.run_scope_validation, intake.RUN_SCOPE_VALIDATION_SQL),
    (intake.run_scope_membership, intake.RUN_SCOPE_MEMBERSHIP_SQL),
    (intake.run_fetch_summary, intake.RUN_FETCH_SUMMARY_SQL),
    (feed.feed_page_decode, feed.FEED_PAGE_DECODE_SQL),
    (feed.page_validation_report, feed.PAGE_VALIDATION_REPORT_SQL),
    (feed.paged_extraction, feed.PAGED_EXTRACTION_SQL),
    (feed.feed_scan_all_runs, feed.FEED_SCAN_ALL_RUNS_SQL),
    (feed.sliced_feed_scan, feed.SLICED_FEED_SCAN_SQL),
    (feed.feed_scan_failures, feed.FEED_SCAN_FAILURES_SQL),
    (merge.version_gated_upsert, merge.VERSION_GATED_UPSERT_SQL),
    (merge.upsert_updates, merge.UPSERT_UPDATES_SQL),
    (merge.upsert_inserts, merge.UPSERT_INSERTS_SQL),
    (merge.upsert_change_counts, merge.UPSERT_CHANGE_COUNTS_SQL),
    (merge.upsert_touched_days, merge.UPSERT_TOUCHED_DAYS_SQL),
    (merge.moved_event_report, merge.MOVED_EVENT_REPORT_SQL),
    (merge.upsert_rejected_revisions, merge.UPSERT_REJECTED_REVISIONS_SQL),
    (merge.revision_replay_latest, merge.REVISION_REPLAY_LATEST_SQL),
    (reconcile.store_feed_reconciliation, reconcile.STORE_FEED_RECONCILIATION_SQL),
    (reconcile.refetch_windows, reconcile.REFETCH_WINDOWS_SQL),
    (backfill_log.backfill_run_log, backfill_log.BACKFILL_RUN_LOG_SQL),
    (profile.area_activity_report, profile.AREA_ACTIVITY_REPORT_SQL),
    (history.event_revision_history, history.EVENT_REVISION_HISTORY_SQL),
    (drift.feed_schema_drift, drift.FEED_SCHEMA_DRIFT_SQL),
    (aftershocks.aftershock_catalog, aftershocks.AFTERSHOCK_CATALOG_SQL),
]


def _check(spark, fn, sql, folder):
    root = data_dir(folder)
    ok, msg = same_rows(rows_of_spark(fn(spark, root)), rows_of_duck(duck(root), sql))
    assert ok, msg


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", READS, ids=[f.__name__ for f, _ in READS])
def test_report_matches_sql(spark, fn, sql, folder):
    _check(spark, fn, sql, folder)


def test_batch_latest_per_key(spark):
    _check(spark, intake.batch_latest_per_key, merge.BATCH_LATEST_PER_KEY_SQL, "odd")


def test_ordered_reports_keep_their_order(spark):
    root = data_dir("sf0.01")
    days = [r["event_date"] for r in analyst.daily_totals_weighted_depth(spark, root).collect()]
    assert days == sorted(days)
    mix = [(r["events"], r["mag_bucket"]) for r in analyst.bucket_mix(spark, root).collect()]
    assert mix == sorted(mix, key=lambda t: (-t[0], t[1]))


def test_approximate_counts_within_five_percent(spark):
    root = data_dir("sf0.1")
    con = duck(root)
    exact = dict(
        con.sql(
            """SELECT CAST(timezone('UTC', epoch_ms(properties."time")) AS DATE), COUNT(DISTINCT id)
               FROM quake_features WHERE id IS NOT NULL AND properties."time" IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    for r in profile.approx_distinct_events_per_day(spark, root).collect():
        assert abs(r["distinct_events"] - exact[r["event_date"]]) <= 0.05 * exact[r["event_date"]]
    exact_b = {
        b: (d, i)
        for b, d, i in con.sql(
            """SELECT CASE WHEN mag < 3.5 THEN '<3.5' WHEN mag < 4.5 THEN '3.5-4.4' ELSE '>=4.5' END,
                      COUNT(DISTINCT CAST(timezone('UTC', event_time) AS DATE)), COUNT(DISTINCT id)
               FROM event_store WHERE mag IS NOT NULL GROUP BY 1"""
        ).fetchall()
    }
    for r in profile.approx_bucket_days_present(spark, root).collect():
        days, ids = exact_b[r["mag_bucket"]]
        assert abs(r["days_present"] - days) <= 0.05 * days
        assert abs(r["distinct_ids"] - ids) <= 0.05 * ids
