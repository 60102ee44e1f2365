"""Maps each query that can be expressed in SQL to its reference SQL statement."""

from platewatch.plans import (
    cleaning,
    cleaning_sql,
    enrichment,
    enrichment_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    quality,
    quality_sql,
    scores,
    scores_sql,
    streams,
    streams_sql,
    violations,
    violations_sql,
)

REFERENCE_SQL = {
    violations.top_violations: violations_sql.TOP_VIOLATIONS,
    violations.violation_counts: violations_sql.MENTIONS_PER_CODE,
    violations.violations_by_category: violations_sql.MENTIONS_PER_CATEGORY,
    violations.category_totals: violations_sql.CATEGORY_TOTALS,
    violations.top_category_per_code: violations_sql.TOP_CATEGORIES,
    violations.violations_by_zip: violations_sql.MENTIONS_PER_ZIP,
    violations.violations_by_facility: violations_sql.MENTIONS_PER_BUSINESS,
    violations.facility_map: violations_sql.MENTIONS_PER_SITE,
    violations.top_facilities: violations_sql.TOP_SITES,
    violations.monthly_violation_trends: violations_sql.MONTHLY_MENTIONS,
    violations.code_failure_stats: violations_sql.FAILURE_STATS,
    violations.handwashing_by_result: violations_sql.HANDWASHING_PER_RESULT,
    violations.violation_cooccurrence: violations_sql.CODE_PAIRS,
    violations.top_violation_pairs: violations_sql.TOP_CODE_PAIRS,
    violations.cooccurrence_heatmap: violations_sql.HEATMAP_CELLS,
    violations.zip_violation_density: violations_sql.ZIP_DENSITY,
    violations.top_zips: violations_sql.TOP_ZIPS,
    violations.facilities_per_zip: violations_sql.FACILITIES_PER_ZIP,
    violations.violation_tiers: violations_sql.VIOLATION_TIERS,
    violations.build_violation_views: violations_sql.VIEW_SUMMARIES,
    violations.export_inspection_slice: violations_sql.FILTERED_INSPECTIONS,
    cleaning.clean_inspections: cleaning_sql.CLEANED_INSPECTIONS,
    cleaning.clean_inspections_strict: cleaning_sql.STRICTLY_CLEANED_INSPECTIONS,
    cleaning.clean_inspections_literal: cleaning_sql.LITERALLY_CLEANED_INSPECTIONS,
    cleaning.cleaning_funnel: cleaning_sql.ROWS_PER_CLEANING_RULE,
    cleaning.canonicalize_cities: cleaning_sql.CITY_SPELLINGS,
    cleaning.categorize_facilities: cleaning_sql.FACILITY_CATEGORIES,
    cleaning.classify_inspection_types: cleaning_sql.INSPECTION_FAMILIES,
    cleaning.parse_violation_codes: cleaning_sql.VIOLATION_FEATURES,
    quality.null_profile: quality_sql.NULLS_PER_COLUMN,
    quality.duplicate_audit: quality_sql.DUPLICATE_KEYS,
    quality.repeated_profiles: quality_sql.DUPLICATE_PROFILES,
    quality.uncontested_records: quality_sql.CONFLICT_FREE_RECORDS,
    quality.cardinality_audit: quality_sql.DISTINCT_VALUES_PER_FORM,
    quality.value_distributions: quality_sql.VALUE_SHARES,
    quality.manifest_audit: quality_sql.MANIFEST_RECONCILIATION,
    quality.chunk_panels: quality_sql.RECENT_CHUNKS,
    quality.run_stage_status: quality_sql.RUN_STATUS,
    quality.dataset_freshness: quality_sql.FRESHNESS,
    quality.validate_reports: quality_sql.REPORT_CHECKS,
    quality.diff_report_runs: quality_sql.REPORT_DIFFERENCES,
    enrichment.restaurant_master_list: enrichment_sql.MASTER_LIST,
    enrichment.sample_businesses: enrichment_sql.BUSINESS_SAMPLE,
    enrichment.flatten_place_matches: enrichment_sql.PLACE_MATCHES,
    enrichment.flatten_review_matches: enrichment_sql.REVIEW_MATCHES,
    enrichment.review_category_frequency: enrichment_sql.TOP_REVIEW_CATEGORIES,
    enrichment.scan_lookup_checkpoints: enrichment_sql.CHECKPOINT_RECORDS,
    enrichment.build_inspection_events: enrichment_sql.NEW_EVENTS,
    enrichment.enrich_restaurant_profiles: enrichment_sql.NEW_PROFILES,
    enrichment.backfill_place_ids: enrichment_sql.BACKFILLED_EVENTS,
    enrichment.repair_profile_types: enrichment_sql.REPAIRED_TYPES,
    enrichment.profile_venue_flags: enrichment_sql.PROFILE_FLAGS,
    enrichment.build_training_data: enrichment_sql.TRAINING_DATA,
    enrichment.refresh_modelling_tables: enrichment_sql.REFRESHED_TRAINING_DATA,
    enrichment.event_coverage_summary: enrichment_sql.EVENT_COVERAGE,
    enrichment.one_profile_per_name: enrichment_sql.PROFILE_PER_NAME,
    enrichment.sample_place_cohort: enrichment_sql.PLACE_COHORT,
    features.place_history_features: features_sql.PLACE_HISTORY,
    features.inspection_gaps: features_sql.INSPECTION_GAPS,
    features.build_risk_training_set: features_sql.RISK_TRAINING_SET,
    features.feature_correlation: features_sql.FEATURE_CORRELATIONS,
    features.standardize_features: features_sql.STANDARDIZED_FEATURES,
    features.business_lag_features: features_sql.LAG_FEATURES,
    features.next_violation_labels: features_sql.NEXT_LABELS,
    features.zip_target_rate: features_sql.ZIP_RATES,
    features.stratified_split: features_sql.WEIGHTED_SPLIT,
    features.stratified_folds: features_sql.FOLDS,
    features.build_classification_matrix: features_sql.FEATURE_MATRIX_CELLS,
    scores.tune_threshold: scores_sql.F1_PER_THRESHOLD,
    scores.tiered_decisions: scores_sql.RANKED_DECISIONS,
    scores.rank_places_by_risk: scores_sql.RANKED_PLACES,
    scores.classification_report: scores_sql.CLASSIFICATION_REPORT,
    scores.stage_confusion_matrices: scores_sql.STAGE_METRICS,
    scores.roc_pr_curves: scores_sql.CURVE_POINTS,
    scores.tier_outcomes: scores_sql.TIER_OUTCOMES,
    scores.error_analysis: scores_sql.MEANS_PER_OUTCOME,
    scores.score_histogram: scores_sql.SCORE_HISTOGRAM,
    scores.risk_group_profile: scores_sql.RISK_GROUP_METRICS,
    ingest.extract_pages: ingest_sql.PAGINATED_PAGES,
    ingest.convert_pages_to_ndjson: ingest_sql.CONVERTED_LINES,
    ingest.clean_committed_batches: ingest_sql.CLEANED_BATCHES,
    ingest.load_inspections_table: ingest_sql.LOADED_INSPECTIONS,
    ingest.load_ndjson_table: ingest_sql.LOADED_NDJSON_ROWS,
    ingest.ingest_end_to_end: ingest_sql.INGESTED_INSPECTIONS,
    streams.stream_incremental_ingest: streams_sql.FIRST_VALID_RECORDS,
    streams.stream_stage_event_log: streams_sql.FIRST_MESSAGES,
    streams.stream_chunk_health: streams_sql.HOURLY_CHUNK_HEALTH,
    streams.stream_violations_by_zip: violations_sql.MENTIONS_PER_ZIP,
}
