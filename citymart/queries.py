"""All queries that run on a directory of archived tables. Each is a function of ``(spark, data_dir)``."""

from citymart.models.delisting import listing_delisting_risk
from citymart.models.demand import city_customer_model, city_signup_forecast
from citymart.models.imputation import company_city_imputation
from citymart.models.zones import listing_service_zones
from citymart.plans.companies.arrivals import company_file_calendar
from citymart.plans.companies.merges import (
    company_history,
    company_merge_arrival_order,
    company_merge_audit,
)
from citymart.plans.companies.records import company_file_violations
from citymart.plans.listings.duplicates import (
    listing_near_duplicates,
    listings_deduplicate,
)
from citymart.plans.listings.exports import (
    export_facet_counts,
    export_schema_drift,
    listing_export_violations,
)
from citymart.plans.listings.sketches import (
    city_listing_reach_approx,
    city_quantiles_approx,
    heavy_keys_approx,
)
from citymart.plans.listings.snapshots import (
    listing_cohort_retention,
    listing_presence_spells,
    listing_snapshot_diff,
    snapshot_volume_alerts,
)
from citymart.plans.listings.supply import city_supply_profile, host_portfolios
from citymart.plans.mart.approximate import city_monitoring_approx
from citymart.plans.mart.history import city_customer_flows
from citymart.plans.mart.prospects import (
    city_market_gaps,
    city_monthly_growth,
    city_top_hosts,
)
from citymart.plans.mart.quality import monitoring_reconciliation, table_profile
from citymart.plans.places.directory import (
    city_monitoring_enriched,
    company_city_from_zip,
    company_zip_audit,
    region_monitoring,
)
from citymart.plans.places.hotspots import listing_hotspots
from citymart.plans.places.proximity import (
    city_monitoring_located,
    company_catchment,
    listing_coordinate_audit,
    listing_nearest_town,
)
from citymart.plans.places.spellings import (
    city_fuzzy_match,
    city_monitoring_folded,
    city_spelling_variants,
)
from citymart.replay.companies import (
    company_batch_merge,
    company_batch_rollback,
    company_change_feed,
    company_csv_read,
    company_file_upsert,
    company_load_quarantine,
    company_staging_load,
    company_upload_gate,
)
from citymart.replay.daily import (
    daily_run,
    daily_run_late_retry,
    daily_run_overlap,
    daily_run_restart,
    daily_run_retry,
    daily_run_salvage,
    daily_run_status,
)
from citymart.replay.listings import (
    listings_export_landing,
    listings_load_quarantine,
    listings_refresh,
)
from citymart.replay.mart import (
    city_monitoring,
    first_run_bootstrap,
    monitoring_backfill,
    monitoring_day_rerun,
    monitoring_from_snapshots,
    monitoring_late_restatement,
)
from citymart.replay.streams import (
    city_monitoring_stream,
    company_move_stream,
    company_upsert_stream,
    company_weekly_activity_stream,
    listing_export_stream,
    listing_registry_stream,
)

__all__ = [
    "city_customer_flows",
    "city_customer_model",
    "city_fuzzy_match",
    "city_listing_reach_approx",
    "city_market_gaps",
    "city_monitoring",
    "city_monitoring_approx",
    "city_monitoring_enriched",
    "city_monitoring_folded",
    "city_monitoring_located",
    "city_monitoring_stream",
    "city_monthly_growth",
    "city_quantiles_approx",
    "city_signup_forecast",
    "city_spelling_variants",
    "city_supply_profile",
    "city_top_hosts",
    "company_batch_merge",
    "company_batch_rollback",
    "company_catchment",
    "company_change_feed",
    "company_city_from_zip",
    "company_city_imputation",
    "company_csv_read",
    "company_file_calendar",
    "company_file_upsert",
    "company_file_violations",
    "company_history",
    "company_load_quarantine",
    "company_merge_arrival_order",
    "company_merge_audit",
    "company_move_stream",
    "company_staging_load",
    "company_upload_gate",
    "company_upsert_stream",
    "company_weekly_activity_stream",
    "company_zip_audit",
    "daily_run",
    "daily_run_late_retry",
    "daily_run_overlap",
    "daily_run_restart",
    "daily_run_retry",
    "daily_run_salvage",
    "daily_run_status",
    "export_facet_counts",
    "export_schema_drift",
    "first_run_bootstrap",
    "heavy_keys_approx",
    "host_portfolios",
    "listing_cohort_retention",
    "listing_coordinate_audit",
    "listing_delisting_risk",
    "listing_export_stream",
    "listing_export_violations",
    "listing_hotspots",
    "listing_near_duplicates",
    "listing_nearest_town",
    "listing_presence_spells",
    "listing_registry_stream",
    "listing_service_zones",
    "listing_snapshot_diff",
    "listings_deduplicate",
    "listings_export_landing",
    "listings_load_quarantine",
    "listings_refresh",
    "monitoring_backfill",
    "monitoring_day_rerun",
    "monitoring_late_restatement",
    "monitoring_from_snapshots",
    "monitoring_reconciliation",
    "region_monitoring",
    "snapshot_volume_alerts",
    "table_profile",
]
