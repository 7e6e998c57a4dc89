"""Each query against a set-based statement of what it returns, run by DuckDB.

Run over the small scale folder and over the folder of odd rows (nulls,
repeated rows, repeated keys).
"""

import pytest

from conftest import duck_rows
from helpers import assert_same_rows
from loadstar.plans import activity, changes, exports, logs, merges, objects, orders, releases, staging
from loadstar.sources import jdbc

CASES = [
    (changes.change_latest_per_order, changes.CHANGE_LATEST_PER_ORDER_SQL, ["order_changes"]),
    (changes.change_duplicate_report, changes.CHANGE_DUPLICATE_REPORT_SQL, ["order_changes"]),
    (changes.null_key_quarantine, changes.NULL_KEY_QUARANTINE_SQL, ["order_changes"]),
    (changes.late_change_report, changes.LATE_CHANGE_REPORT_SQL, ["order_changes"]),
    (changes.target_key_audit, changes.TARGET_KEY_AUDIT_SQL, ["clean_orders"]),
    (changes.batch_reconcile, changes.BATCH_RECONCILE_SQL, ["order_changes", "batch_manifest"]),
    (changes.change_rejections_per_batch, changes.CHANGE_REJECTIONS_PER_BATCH_SQL, ["order_changes"]),
    (changes.order_version_history, changes.ORDER_VERSION_HISTORY_SQL, ["order_changes"]),
    (logs.error_statement_trace, logs.ERROR_STATEMENT_TRACE_SQL, ["error_log", "query_log"]),
    (jdbc.jdbc_scan_plan, jdbc.JDBC_SCAN_PLAN_SQL, ["source_orders"]),
    (releases.verified_batch_upsert, releases.VERIFIED_BATCH_UPSERT_SQL, ["clean_orders", "order_changes", "batch_manifest"]),
    (merges.order_change_upsert, merges.NEXT_ORDERS_STATE_SQL, ["clean_orders", "order_changes"]),
    (merges.customer_order_totals, merges.CUSTOMER_ORDER_TOTALS_SQL, ["clean_orders", "order_changes"]),
    (merges.upsert_columns, merges.UPSERT_COLUMNS_SQL, ["clean_orders", "order_changes"]),
    (merges.insert_if_absent, merges.INSERT_IF_ABSENT_SQL, ["clean_orders", "order_changes"]),
    (merges.update_where, merges.UPDATE_WHERE_SQL, ["clean_orders"]),
    (merges.delete_where, merges.DELETE_WHERE_SQL, ["clean_orders"]),
    (merges.apply_many, merges.APPLY_MANY_SQL, ["clean_orders", "order_changes"]),
    (merges.atomic_order_publish, merges.ATOMIC_ORDER_PUBLISH_SQL, ["clean_orders"]),
    (orders.clean_transform, orders.CLEAN_TRANSFORM_SQL, ["source_orders"]),
    (orders.order_copy_transform, orders.ORDER_COPY_TRANSFORM_SQL, ["source_orders"]),
    (orders.copy_reconcile, orders.COPY_RECONCILE_SQL, ["source_orders", "clean_orders"]),
    (orders.quickstart_region_report, orders.QUICKSTART_REGION_REPORT_SQL, ["clean_orders"]),
    (orders.region_cancel_rates, orders.REGION_CANCEL_RATES_SQL, ["source_orders"]),
    (orders.global_aggregate, orders.GLOBAL_AGGREGATE_SQL, ["clean_orders"]),
    (orders.sort_limit, orders.SORT_LIMIT_SQL, ["clean_orders"]),
    (orders.first_row, orders.FIRST_ROW_SQL, ["source_orders"]),
    (orders.sql_query, orders.SQL_QUERY_SQL, ["source_orders"]),
    (activity.filter_project, activity.FILTER_PROJECT_SQL, ["activity"]),
    (activity.group_aggregate, activity.GROUP_AGGREGATE_SQL, ["activity"]),
    (activity.activity_chunked_totals, activity.ACTIVITY_CHUNKED_TOTALS_SQL, ["activity"]),
    (staging.load_report, staging.LOAD_REPORT_SQL, ["staged_rows"]),
    (logs.sqlstate_transient_flags, logs.SQLSTATE_TRANSIENT_FLAGS_SQL, ["error_log"]),
    (objects.object_exists, objects.OBJECT_EXISTS_SQL, ["batch_manifest", "landing_files"]),
    (objects.object_write, objects.OBJECT_WRITE_SQL, ["query_log"]),
    (objects.object_mirror, objects.OBJECT_MIRROR_SQL, ["batch_manifest", "landing_files"]),
    (objects.page_object_roundtrip, objects.PAGE_OBJECT_ROUNDTRIP_SQL, ["pages"]),
    (objects.lake_scan, objects.LAKE_SCAN_SQL, ["activity"]),
    (exports.query_csv_export, exports.QUERY_CSV_EXPORT_SQL, ["query_log"]),
    (exports.query_json_export, exports.QUERY_JSON_EXPORT_SQL, ["error_log"]),
    (exports.document_csv_roundtrip, exports.DOCUMENT_CSV_ROUNDTRIP_SQL, ["documents"]),
    (exports.bulk_insert, exports.BULK_INSERT_SQL, ["source_orders"]),
    (exports.frame_insert, exports.FRAME_INSERT_SQL, ["activity"]),
]


@pytest.mark.parametrize("fn,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_statement(spark, data_root, folder, fn, sql, tables):
    data_dir = f"{data_root}/{folder}"
    actual = fn(spark, data_dir).collect()
    expected = duck_rows(data_dir, sql, tables)
    assert_same_rows(actual, expected)
