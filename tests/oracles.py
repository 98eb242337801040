"""Each job paired with the DuckDB statement of its expected result."""

from __future__ import annotations

from tenderscope import jobs, jobs_sql
from tenderscope.operators import cleaning_sql, concentration_sql, quality_sql, splitting_sql, suppliers_sql
from tenderscope.plans import analysis_sql, loaders_sql

ORACLES = {
    "read_register_batches": (jobs.read_register_batches, cleaning_sql.READ_REGISTER_BATCHES_SQL),
    "union_batches": (jobs.union_batches, cleaning_sql.UNION_BATCHES_SQL),
    "read_api_pages": (jobs.read_api_pages, cleaning_sql.READ_API_PAGES_SQL),
    "failed_feed_pages": (jobs.failed_feed_pages, jobs_sql.FAILED_FEED_PAGES_SQL),
    "conform_columns": (jobs.conform_columns, cleaning_sql.CONFORM_COLUMNS_SQL),
    "clean_amounts": (jobs.clean_amounts, cleaning_sql.CLEAN_AMOUNTS_SQL),
    "net_of_vat": (jobs.net_of_vat, cleaning_sql.NET_OF_VAT_SQL),
    "coerce_numbers": (jobs.coerce_numbers, cleaning_sql.COERCE_NUMBERS_SQL),
    "coerce_with_default": (jobs.coerce_with_default, cleaning_sql.COERCE_WITH_DEFAULT_SQL),
    "parse_dates": (jobs.parse_dates, cleaning_sql.PARSE_DATES_SQL),
    "filter_period": (jobs.filter_period, cleaning_sql.FILTER_PERIOD_SQL),
    "filter_eligible": (jobs.filter_eligible, cleaning_sql.FILTER_ELIGIBLE_SQL),
    "dedupe_first": (jobs.dedupe_first, cleaning_sql.DEDUPE_FIRST_SQL),
    "classify_by_rules": (jobs.classify_by_rules, cleaning_sql.CLASSIFY_BY_RULES_SQL),
    "prepare_register": (jobs.prepare_register, loaders_sql.PREPARE_REGISTER_SQL),
    "prepare_feed": (jobs.prepare_feed, loaders_sql.PREPARE_FEED_SQL),
    "stage_contracts": (jobs.stage_contracts, loaders_sql.STAGE_CONTRACTS_SQL),
    "fill_fallbacks": (jobs.fill_fallbacks, cleaning_sql.FILL_FALLBACKS_SQL),
    "assign_threshold": (jobs.assign_threshold, cleaning_sql.ASSIGN_THRESHOLD_SQL),
    "code_division": (jobs.code_division, cleaning_sql.CODE_DIVISION_SQL),
    "strip_prefixes": (jobs.strip_prefixes, cleaning_sql.STRIP_PREFIXES_SQL),
    "source_totals": (jobs.source_totals, jobs_sql.SOURCE_TOTALS_SQL),
    "counts_by_year": (jobs.counts_by_year, jobs_sql.COUNTS_BY_YEAR_SQL),
    "classification_coverage": (jobs.classification_coverage, jobs_sql.CLASSIFICATION_COVERAGE_SQL),
    "hhi_by_buyer": (jobs.hhi_by_buyer, concentration_sql.HHI_BY_BUYER_SQL),
    "hhi_by_buyer_year": (jobs.hhi_by_buyer_year, concentration_sql.HHI_BY_BUYER_YEAR_SQL),
    "hhi_by_sector": (jobs.hhi_by_sector, concentration_sql.HHI_BY_SECTOR_SQL),
    "hhi_bands": (jobs.hhi_bands, concentration_sql.HHI_BANDS_SQL),
    "concentration_summary": (jobs.concentration_summary, concentration_sql.CONCENTRATION_SUMMARY_SQL),
    "label_sectors": (jobs.label_sectors, concentration_sql.LABEL_SECTORS_SQL),
    "compare_sectors": (jobs.compare_sectors, concentration_sql.COMPARE_SECTORS_SQL),
    "rank_sectors": (jobs.rank_sectors, concentration_sql.RANK_SECTORS_SQL),
    "rank_buyers": (jobs.rank_buyers, concentration_sql.RANK_BUYERS_SQL),
    "top_suppliers_by_buyer": (jobs.top_suppliers_by_buyer, concentration_sql.TOP_SUPPLIERS_BY_BUYER_SQL),
    "split_alerts": (jobs.split_alerts, splitting_sql.SPLIT_ALERTS_SQL),
    "alert_evidence": (jobs.alert_evidence, splitting_sql.ALERT_EVIDENCE_SQL),
    "alert_members": (jobs.alert_members, splitting_sql.ALERT_MEMBERS_SQL),
    "alert_summary": (jobs.alert_summary, splitting_sql.ALERT_SUMMARY_SQL),
    "rank_alerts": (jobs.rank_alerts, splitting_sql.RANK_ALERTS_SQL),
    "threshold_breaches": (jobs.threshold_breaches, splitting_sql.THRESHOLD_BREACHES_SQL),
    "alert_episodes": (jobs.alert_episodes, splitting_sql.ALERT_EPISODES_SQL),
    "supplier_year_stats": (jobs.supplier_year_stats, suppliers_sql.SUPPLIER_YEAR_STATS_SQL),
    "price_escalation": (jobs.price_escalation, suppliers_sql.PRICE_ESCALATION_SQL),
    "first_last_growth": (jobs.first_last_growth, suppliers_sql.FIRST_LAST_GROWTH_SQL),
    "supplier_profile": (jobs.supplier_profile, suppliers_sql.SUPPLIER_PROFILE_SQL),
    "supplier_buyer_rollup": (jobs.supplier_buyer_rollup, suppliers_sql.SUPPLIER_BUYER_ROLLUP_SQL),
    "watchlist_contracts": (jobs.watchlist_contracts, suppliers_sql.WATCHLIST_CONTRACTS_SQL),
    "supplier_timeline": (jobs.supplier_timeline, suppliers_sql.SUPPLIER_TIMELINE_SQL),
    "threshold_timeline": (jobs.threshold_timeline, suppliers_sql.THRESHOLD_TIMELINE_SQL),
    "type_timeline": (jobs.type_timeline, suppliers_sql.TYPE_TIMELINE_SQL),
    "supplier_name_variants": (jobs.supplier_name_variants, suppliers_sql.SUPPLIER_NAME_VARIANTS_SQL),
    "cross_source_suppliers": (jobs.cross_source_suppliers, suppliers_sql.CROSS_SOURCE_SUPPLIERS_SQL),
    "load_audit": (jobs.load_audit, quality_sql.LOAD_AUDIT_SQL),
    "quarantine_register_rows": (jobs.quarantine_register_rows, quality_sql.QUARANTINE_REGISTER_ROWS_SQL),
    "register_value_profile": (jobs.register_value_profile, quality_sql.REGISTER_VALUE_PROFILE_SQL),
    "headline_stats": (jobs.headline_stats, analysis_sql.HEADLINE_STATS_SQL),
    "read_exported_csv": (jobs.read_exported_csv, loaders_sql.STAGE_CONTRACTS_SQL),
    "merge_register_batch": (jobs.merge_register_batch, loaders_sql.PREPARE_REGISTER_SQL),
    "append_feed_pages": (jobs.append_feed_pages, loaders_sql.PREPARE_FEED_SQL),
    "stream_register_load": (jobs.stream_register_load, loaders_sql.PREPARE_REGISTER_SQL),
    "stream_feed_pages": (jobs.stream_feed_pages, loaders_sql.PREPARE_FEED_SQL),
    "stream_split_alerts": (jobs.stream_split_alerts, splitting_sql.REGISTER_SPLIT_ALERTS_SQL),
    "stream_hhi_by_buyer": (jobs.stream_hhi_by_buyer, concentration_sql.REGISTER_HHI_BY_BUYER_SQL),
}
