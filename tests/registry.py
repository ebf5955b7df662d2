"""Query name to job, for the tests (the same names the library documents in its README)."""

from pricelens.plans import analytics, category_flow, item_flow, loading, models, quality, uploads

JOBS = {
    "category_prices": category_flow.run_category_prices,
    "item_price_changes": item_flow.run_item_price_changes,
    "clean_quotes_strict": item_flow.run_clean_quotes_strict,
    "clean_quotes_lenient": item_flow.run_clean_quotes_lenient,
    "classify_items": category_flow.run_classify_items,
    "write_category_prices": category_flow.run_write_category_prices,
    "export_by_category": category_flow.run_export_by_category,
    "category_view": category_flow.run_category_view,
    "distinct_categories": category_flow.run_distinct_categories,
    "regional_series": category_flow.run_regional_series,
    "default_category": category_flow.run_default_category,
    "dearest_regions": category_flow.run_dearest_regions,
    "category_price_changes": category_flow.run_category_price_changes,
    "harmonised_category_prices": category_flow.run_harmonised_category_prices,
    "item_price_spread": item_flow.run_item_price_spread,
    "series_gaps": item_flow.run_series_gaps,
    "carry_forward_prices": item_flow.run_carry_forward_prices,
    "dedupe_quotes": loading.run_dedupe_quotes,
    "apply_quote_corrections": loading.run_apply_quote_corrections,
    "load_quote_batches": loading.run_load_quote_batches,
    "upsert_item_means": loading.run_upsert_item_means,
    "incremental_month_refresh": loading.run_incremental_month_refresh,
    "category_prices_current": loading.run_category_prices_current,
    "item_price_changes_current": loading.run_item_price_changes_current,
    "category_prices_as_of": loading.run_category_prices_as_of,
    "validate_quotes": quality.run_validate_quotes,
    "quarantine_bad_quotes": quality.run_quarantine_bad_quotes,
    "batch_load_audit": quality.run_batch_load_audit,
    "region_code_audit": quality.run_region_code_audit,
    "late_quote_report": quality.run_late_quote_report,
    "quote_counts": quality.run_quote_counts,
    "approx_distinct_shops": quality.run_approx_distinct_shops,
    "item_desc_variants": quality.run_item_desc_variants,
    "unmapped_items": quality.run_unmapped_items,
    "mapper_conflicts": quality.run_mapper_conflicts,
    "approx_price_quantiles": analytics.run_approx_price_quantiles,
    "heavy_hitter_items": analytics.run_heavy_hitter_items,
    "trimmed_item_means": analytics.run_trimmed_item_means,
    "chained_category_index": analytics.run_chained_category_index,
    "file_layouts": uploads.run_file_layouts,
    "scan_month_range": uploads.run_scan_month_range,
    "scan_directory": uploads.run_scan_directory,
    "ingest_quote_files": uploads.run_ingest_quote_files,
    "item_class_model": models.run_item_class_model,
    "price_anomaly_model": models.run_price_anomaly_model,
    "category_price_forecast": models.run_category_price_forecast,
}
