"""Every batch job by name, for command-line runs and tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rentlens.plans import (
    audits,
    boundaries,
    estimates,
    forecasts,
    hosts,
    listings,
    markets,
    overview,
    published,
    quality,
    ratings,
    reports,
    rents,
    trends,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # listing scrapes
    "clean_listings": listings.clean_listings,
    "dedupe_listing_snapshots": listings.dedupe_listing_snapshots,
    "current_listings": listings.current_listings,
    "late_scrape_rows": listings.late_scrape_rows,
    "scrape_quality_summary": listings.scrape_quality_summary,
    "listing_price_history": listings.listing_price_history,
    "price_change_between_scrapes": listings.price_change_between_scrapes,
    "listing_turnover_per_scrape": listings.listing_turnover_per_scrape,
    "listing_cohort_retention": listings.listing_cohort_retention,
    "listing_column_audit": audits.listing_column_audit,
    "host_portfolio": listings.host_portfolio,
    "host_networks": hosts.host_networks,
    "top_hosts_by_listings": listings.top_hosts_by_listings,
    "amenity_counts": listings.amenity_counts,
    "approx_distinct_listings_per_scrape": listings.approx_distinct_listings_per_scrape,
    "type_listings_by_dictionary": listings.type_listings_by_dictionary,
    "validate_listing_rows": quality.validate_listing_rows,
    "price_trend": trends.price_trend,
    "price_trend_by_neighbourhood": trends.price_trend_by_neighbourhood,
    "matched_price_index": trends.matched_price_index,
    "nightly_price_estimates": estimates.nightly_price_estimates,
    # listing markets by crosswalk region
    "availability_by_region": markets.availability_by_region,
    "license_status_by_region": markets.license_status_by_region,
    "room_type_mix_by_region": markets.room_type_mix_by_region,
    "superhost_share_by_region": markets.superhost_share_by_region,
    "host_concentration_by_region": markets.host_concentration_by_region,
    "approx_distinct_hosts_by_region": markets.approx_distinct_hosts_by_region,
    # rent surveys
    "clean_rent_table": rents.clean_rent_table,
    "clean_rent_summary": rents.clean_rent_summary,
    "rent_by_region": rents.rent_by_region,
    "bedroom_rent_by_region": rents.bedroom_rent_by_region,
    "region_alias_bridge": rents.region_alias_bridge,
    "crosswalk_repairs": audits.crosswalk_repairs,
    "regions_without_rent": rents.regions_without_rent,
    "metro_rent_totals": rents.metro_rent_totals,
    "survey_area_coverage": rents.survey_area_coverage,
    "rent_summary_numeric": rents.rent_summary_numeric,
    "vacancy_trend_by_zone": rents.vacancy_trend_by_zone,
    "rent_growth_by_area": rents.rent_growth_by_area,
    "survey_reliability_profile": rents.survey_reliability_profile,
    # price reports
    "price_index_history": reports.price_index_history,
    "benchmark_price_by_region_month": reports.benchmark_price_by_region_month,
    "report_change_consistency": reports.report_change_consistency,
    "report_month_coverage": reports.report_month_coverage,
    "report_area_coverage": reports.report_area_coverage,
    "home_price_backcast": forecasts.home_price_backcast,
    "home_price_forecast": forecasts.home_price_forecast,
    "entire_homes_vs_vacant_rentals": overview.entire_homes_vs_vacant_rentals,
    "region_market_overview": overview.region_market_overview,
    "short_term_vs_long_term_rent": overview.short_term_vs_long_term_rent,
    # boundaries
    "current_region_boundaries": boundaries.current_region_boundaries,
    "listings_per_region": boundaries.listings_per_region,
    "region_listing_counts_by_scrape": boundaries.region_listing_counts_by_scrape,
    "listings_with_regions": boundaries.listings_with_regions,
    "listings_outside_regions": boundaries.listings_outside_regions,
    "nearest_region_for_unplaced_listings": boundaries.nearest_region_for_unplaced_listings,
    "listings_in_overlaps": boundaries.listings_in_overlaps,
    "listing_density_by_region": boundaries.listing_density_by_region,
    "avg_price_by_region_scrape": boundaries.avg_price_by_region_scrape,
    "price_percentiles_by_region": boundaries.price_percentiles_by_region,
    "approx_price_quantiles_by_region": boundaries.approx_price_quantiles_by_region,
    "neighbourhood_region_mismatch": boundaries.neighbourhood_region_mismatch,
    "region_overlaps": boundaries.region_overlaps,
    "region_map_layers": published.region_map_layers,
    # ratings
    "review_score_correlation": ratings.review_score_correlation,
    "correlation_by_room_type": ratings.correlation_by_room_type,
    "index_room_types": ratings.index_room_types,
    "assemble_rating_features": ratings.assemble_rating_features,
    "listing_train_validation_split": ratings.listing_train_validation_split,
    "rating_drivers": ratings.rating_drivers,
    "rating_model_r2": ratings.rating_model_r2,
    "rating_predictions": ratings.rating_predictions,
    "rating_drivers_per_scrape": ratings.rating_drivers_per_scrape,
}
