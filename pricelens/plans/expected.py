"""Expected-result SQL by query name."""

from pricelens.plans import expected_sql as R

EXPECTED_SQL = {
    "clean_quotes_lenient": R.CLEAN_QUOTES_LENIENT_SQL,
    "clean_quotes_strict": R.CLEAN_QUOTES_STRICT_SQL,
    "category_prices": R.CATEGORY_PRICES_SQL,
    "write_category_prices": R.CATEGORY_PRICES_SQL,
    "harmonised_category_prices": R.HARMONISED_CATEGORY_PRICES_SQL,
    "item_price_changes": R.ITEM_PRICE_CHANGES_SQL,
    "classify_items": R.CLASSIFY_ITEMS_SQL,
    "dedupe_quotes": R.DEDUPE_QUOTES_SQL,
    "apply_quote_corrections": R.APPLY_QUOTE_CORRECTIONS_SQL,
    "category_prices_current": R.CATEGORY_PRICES_CURRENT_SQL,
    "category_prices_as_of": R.CATEGORY_PRICES_CURRENT_SQL,
    "incremental_month_refresh": R.CATEGORY_PRICES_SQL,
    "item_price_changes_current": R.ITEM_PRICE_CHANGES_CURRENT_SQL,
    "distinct_categories": R.DISTINCT_CATEGORIES_SQL,
    "category_price_changes": R.CATEGORY_PRICE_CHANGES_SQL,
    "dearest_regions": R.DEAREST_REGIONS_SQL,
    "default_category": R.DEFAULT_CATEGORY_SQL,
    "item_price_spread": R.ITEM_PRICE_SPREAD_SQL,
    "series_gaps": R.SERIES_GAPS_SQL,
    "validate_quotes": R.VALIDATE_QUOTES_SQL,
    "quarantine_bad_quotes": R.QUARANTINE_BAD_QUOTES_SQL,
    "batch_load_audit": R.BATCH_LOAD_AUDIT_SQL,
    "region_code_audit": R.REGION_CODE_AUDIT_SQL,
    "late_quote_report": R.LATE_QUOTE_REPORT_SQL,
    "quote_counts": R.QUOTE_COUNTS_SQL,
    "item_desc_variants": R.ITEM_DESC_VARIANTS_SQL,
    "unmapped_items": R.UNMAPPED_ITEMS_SQL,
    "mapper_conflicts": R.MAPPER_CONFLICTS_SQL,
    "heavy_hitter_items": R.HEAVY_HITTER_ITEMS_SQL,
    "load_quote_batches": R.LOAD_QUOTE_BATCHES_SQL,
    "upsert_item_means": R.UPSERT_ITEM_MEANS_SQL,
    "export_by_category": R.EXPORT_BY_CATEGORY_SQL,
    "category_view": R.CATEGORY_VIEW_SQL,
    "scan_month_range": R.SCAN_MONTH_RANGE_SQL,
    "scan_directory": R.SCAN_DIRECTORY_SQL,
    "ingest_quote_files": R.INGEST_QUOTE_FILES_SQL,
    "file_layouts": R.FILE_LAYOUTS_SQL,
    "chained_category_index": R.CHAINED_CATEGORY_INDEX_SQL,
    "regional_series": R.REGIONAL_SERIES_SQL,
    "carry_forward_prices": R.CARRY_FORWARD_PRICES_SQL,
}
