"""Jobs paired with the reference SQL that states their result."""

from visitlake.plans import behaviour, cleaning, counting, enrichment, keyspace, lines, loading, nightly, profiles, reports, upkeep
from visitlake.streaming import runs

CHECKED = {
    "parse_visit_lines": (lines.parse_visit_lines, lines.PARSE_VISIT_LINES_SQL),
    "parse_profile_lines": (lines.parse_profile_lines, lines.PARSE_PROFILE_LINES_SQL),
    "quarantine_visit_lines": (lines.quarantine_visit_lines, lines.QUARANTINE_VISIT_LINES_SQL),
    "visit_file_summary": (lines.visit_file_summary, lines.VISIT_FILE_SUMMARY_SQL),
    "duplicate_visit_lines": (lines.duplicate_visit_lines, lines.DUPLICATE_VISIT_LINES_SQL),
    "visit_key_collisions": (lines.visit_key_collisions, lines.VISIT_KEY_COLLISIONS_SQL),
    "late_visit_lines": (lines.late_visit_lines, lines.LATE_VISIT_LINES_SQL),
    "invalid_visit_times": (lines.invalid_visit_times, lines.INVALID_VISIT_TIMES_SQL),
    "country_code_variants": (lines.country_code_variants, lines.COUNTRY_CODE_VARIANTS_SQL),
    "load_visits_bulk": (loading.load_visits_bulk, loading.LOAD_VISITS_BULK_SQL),
    "load_visits_csv_bulk": (loading.load_visits_csv_bulk, loading.LOAD_VISITS_CSV_BULK_SQL),
    "load_users_bulk": (loading.load_users_bulk, loading.LOAD_USERS_BULK_SQL),
    "load_users_csv_bulk": (loading.load_users_csv_bulk, loading.LOAD_USERS_CSV_BULK_SQL),
    "upsert_visits_direct": (loading.upsert_visits_direct, loading.UPSERT_VISITS_DIRECT_SQL),
    "upsert_user_changes": (loading.upsert_user_changes, loading.UPSERT_USER_CHANGES_SQL),
    "reload_visits_table": (loading.reload_visits_table, loading.RELOAD_VISITS_TABLE_SQL),
    "count_file_visits_by_country": (counting.count_file_visits_by_country, counting.COUNT_FILE_VISITS_BY_COUNTRY_SQL),
    "count_file_visits_by_user_id": (counting.count_file_visits_by_user_id, counting.COUNT_FILE_VISITS_BY_USER_ID_SQL),
    "count_file_visits_by_page": (counting.count_file_visits_by_page, counting.COUNT_FILE_VISITS_BY_PAGE_SQL),
    "count_table_visits_by_country": (counting.count_table_visits_by_country, counting.COUNT_TABLE_VISITS_BY_COUNTRY_SQL),
    "count_table_visits_by_user_id": (counting.count_table_visits_by_user_id, counting.COUNT_TABLE_VISITS_BY_USER_ID_SQL),
    "count_table_visits_by_page": (counting.count_table_visits_by_page, counting.COUNT_TABLE_VISITS_BY_PAGE_SQL),
    "reconcile_country_counts": (counting.reconcile_country_counts, counting.RECONCILE_COUNTRY_COUNTS_SQL),
    "top_active_users": (counting.top_active_users, counting.TOP_ACTIVE_USERS_SQL),
    "visits_by_country_and_user": (counting.visits_by_country_and_user, counting.VISITS_BY_COUNTRY_AND_USER_SQL),
    "visits_per_user_per_country_top": (counting.visits_per_user_per_country_top, counting.VISITS_PER_USER_PER_COUNTRY_TOP_SQL),
    "enriched_visits_by_gender": (enrichment.enriched_visits_by_gender, enrichment.ENRICHED_VISITS_BY_GENDER_SQL),
    "top_users_per_country": (counting.top_users_per_country, counting.TOP_USERS_PER_COUNTRY_SQL),
    "distinct_visitors_by_country": (counting.distinct_visitors_by_country, counting.DISTINCT_VISITORS_BY_COUNTRY_SQL),
    "page_share_by_country": (counting.page_share_by_country, counting.PAGE_SHARE_BY_COUNTRY_SQL),
    "visit_count_histogram": (counting.visit_count_histogram, counting.VISIT_COUNT_HISTOGRAM_SQL),
    "visit_times": (counting.visit_times, counting.VISIT_TIMES_SQL),
    "daily_visits_by_country": (counting.daily_visits_by_country, counting.DAILY_VISITS_BY_COUNTRY_SQL),
    "hourly_visits_by_country": (counting.hourly_visits_by_country, counting.HOURLY_VISITS_BY_COUNTRY_SQL),
    "monthly_active_users": (counting.monthly_active_users, counting.MONTHLY_ACTIVE_USERS_SQL),
    "user_first_last_visit": (counting.user_first_last_visit, counting.USER_FIRST_LAST_VISIT_SQL),
    "new_visitors_by_month": (counting.new_visitors_by_month, counting.NEW_VISITORS_BY_MONTH_SQL),
    "enrich_visits": (enrichment.enrich_visits, enrichment.ENRICH_VISITS_SQL),
    "enrich_visits_shuffle": (enrichment.enrich_visits_shuffle, enrichment.ENRICH_VISITS_SHUFFLE_SQL),
    "enrich_visits_bucketed": (enrichment.enrich_visits_bucketed, enrichment.ENRICH_VISITS_BUCKETED_SQL),
    "enriched_family_groups": (enrichment.enriched_family_groups, enrichment.ENRICHED_FAMILY_GROUPS_SQL),
    "enriched_visits_by_gender_and_page": (
        enrichment.enriched_visits_by_gender_and_page,
        enrichment.ENRICHED_VISITS_BY_GENDER_AND_PAGE_SQL,
    ),
    "enriched_visits_by_age_band_and_country": (
        enrichment.enriched_visits_by_age_band_and_country,
        enrichment.ENRICHED_VISITS_BY_AGE_BAND_AND_COUNTRY_SQL,
    ),
    "visits_without_profile": (enrichment.visits_without_profile, enrichment.VISITS_WITHOUT_PROFILE_SQL),
    "users_without_visits": (enrichment.users_without_visits, enrichment.USERS_WITHOUT_VISITS_SQL),
    "table_row_counts": (enrichment.table_row_counts, enrichment.TABLE_ROW_COUNTS_SQL),
    "assign_key_ranges": (keyspace.assign_key_ranges, keyspace.ASSIGN_KEY_RANGES_SQL),
    "key_range_row_counts": (keyspace.key_range_row_counts, keyspace.KEY_RANGE_ROW_COUNTS_SQL),
    "preview_visits_table": (keyspace.preview_visits_table, keyspace.PREVIEW_VISITS_TABLE_SQL),
    "lookup_keys": (keyspace.lookup_keys, keyspace.LOOKUP_KEYS_SQL),
    "scan_key_prefix": (keyspace.scan_key_prefix, keyspace.SCAN_KEY_PREFIX_SQL),
    "visits_to_cells": (keyspace.visits_to_cells, keyspace.VISITS_TO_CELLS_SQL),
    "visits_to_sparse_rows": (keyspace.visits_to_sparse_rows, keyspace.VISITS_TO_SPARSE_ROWS_SQL),
    "cells_to_visits": (keyspace.cells_to_visits, keyspace.CELLS_TO_VISITS_SQL),
    "read_visits_by_catalog": (keyspace.read_visits_by_catalog, keyspace.READ_VISITS_BY_CATALOG_SQL),
    "read_users_by_catalog": (keyspace.read_users_by_catalog, keyspace.READ_USERS_BY_CATALOG_SQL),
    "invalid_profile_values": (keyspace.invalid_profile_values, keyspace.INVALID_PROFILE_VALUES_SQL),
    "arrange_visits_layout": (keyspace.arrange_visits_layout, keyspace.ARRANGE_VISITS_LAYOUT_SQL),
    "save_visit_stats": (reports.save_visit_stats, reports.SAVE_VISIT_STATS_SQL),
    "rebuild_visit_stats": (reports.rebuild_visit_stats, reports.REBUILD_VISIT_STATS_SQL),
    "visit_count_text_report": (reports.visit_count_text_report, reports.VISIT_COUNT_TEXT_REPORT_SQL),
    "table_visit_count_text_report": (reports.table_visit_count_text_report, reports.TABLE_VISIT_COUNT_TEXT_REPORT_SQL),
    "page_variants": (counting.page_variants, counting.PAGE_VARIANTS_SQL),
    "stats_snapshot_drift": (reports.stats_snapshot_drift, reports.STATS_SNAPSHOT_DRIFT_SQL),
    "stream_visit_counts_by_country": (runs.stream_visit_counts_by_country, counting.COUNT_FILE_VISITS_BY_COUNTRY_SQL),
    "stream_daily_page_counts": (runs.stream_daily_page_counts, runs.STREAM_DAILY_PAGE_COUNTS_SQL),
    "stream_enrich_visits": (runs.stream_enrich_visits, runs.STREAM_ENRICH_VISITS_SQL),
    "stream_ingest_visit_files": (runs.stream_ingest_visit_files, loading.UPSERT_VISITS_DIRECT_SQL),
    "stream_profile_changes_upsert": (runs.stream_profile_changes_upsert, loading.UPSERT_USER_CHANGES_SQL),
    "user_profile_history": (profiles.user_profile_history, profiles.USER_PROFILE_HISTORY_SQL),
    "enrich_visits_as_of": (profiles.enrich_visits_as_of, profiles.ENRICH_VISITS_AS_OF_SQL),
    "visit_sessions": (behaviour.visit_sessions, behaviour.VISIT_SESSIONS_SQL),
    "page_flows": (behaviour.page_flows, behaviour.PAGE_FLOWS_SQL),
    "related_pages": (behaviour.related_pages, behaviour.RELATED_PAGES_SQL),
    "monthly_retention": (behaviour.monthly_retention, behaviour.MONTHLY_RETENTION_SQL),
    "marketing_cube": (behaviour.marketing_cube, behaviour.MARKETING_CUBE_SQL),
    "clean_visits_table": (cleaning.clean_visits_table, cleaning.CLEAN_VISITS_TABLE_SQL),
    "compare_load_routes": (cleaning.compare_load_routes, cleaning.COMPARE_LOAD_ROUTES_SQL),
    "nightly_traffic_run": (nightly.nightly_traffic_run, nightly.NIGHTLY_TRAFFIC_RUN_SQL),
    "unify_stored_keys": (upkeep.unify_stored_keys, upkeep.UNIFY_STORED_KEYS_SQL),
    "unusual_traffic_days": (upkeep.unusual_traffic_days, upkeep.UNUSUAL_TRAFFIC_DAYS_SQL),
    "checkout_funnel": (behaviour.checkout_funnel, behaviour.CHECKOUT_FUNNEL_SQL),
}
