"""Every job with a plain-SQL statement agrees with DuckDB on the small and odd tables."""

from __future__ import annotations

import os

import pytest

from lodgeflow import jobs
from lodgeflow.plans import sql_statements as sql
from tests.compare import diff_rows, duck_rows

PAIRS = {
    jobs.latest_file_loads: sql.LATEST_FILE_LOADS_SQL,
    jobs.distinct_current_rows: sql.DISTINCT_ROWS_SQL,
    jobs.file_load_history: sql.FILE_LOAD_HISTORY_SQL,
    jobs.raw_missing_profile: sql.MISSING_PROFILE_SQL,
    jobs.date_parse_quarantine: sql.DATE_QUARANTINE_SQL,
    jobs.bronze_listings: sql.BRONZE_LISTINGS_SQL,
    jobs.landing_file_periods: sql.LANDING_PERIODS_SQL,
    jobs.file_header_mapping: sql.HEADER_MAPPING_SQL,
    jobs.listings_clean: sql.CLEAN_LISTINGS_SQL,
    jobs.fact_listings_monthly: sql.MONTHLY_FACT_SQL,
    jobs.dim_hosts: sql.HOST_DIMENSION_SQL,
    jobs.dim_location: sql.LOCATION_DIMENSION_SQL,
    jobs.dim_property: sql.PROPERTY_DIMENSION_SQL,
    jobs.dim_roomtype: sql.ROOMTYPE_DIMENSION_SQL,
    jobs.snapshot_host: sql.HOST_HISTORY_SQL,
    jobs.snapshot_location: sql.LOCATION_HISTORY_SQL,
    jobs.snapshot_property: sql.PROPERTY_HISTORY_SQL,
    jobs.snapshot_roomtype: sql.ROOMTYPE_HISTORY_SQL,
    jobs.dim_host_scd: sql.HOST_SCD_SQL,
    jobs.dim_location_scd: sql.LOCATION_SCD_SQL,
    jobs.dim_property_scd: sql.PROPERTY_SCD_SQL,
    jobs.dim_roomtype_scd: sql.ROOMTYPE_SCD_SQL,
    jobs.fact_listings_monthly_scd: sql.FACT_SCD_SQL,
    jobs.fact_listings_monthly_scd_oldest_prior: sql.FACT_SCD_OLDEST_PRIOR_SQL,
    jobs.dm_listing_neighbourhood: sql.NEIGHBOURHOOD_KPIS_SQL,
    jobs.dm_listing_neighbourhood_whole_rates: sql.NEIGHBOURHOOD_KPIS_WHOLE_RATES_SQL,
    jobs.dm_property_type: sql.PROPERTY_KPIS_SQL,
    jobs.dm_property_type_whole_rates: sql.PROPERTY_KPIS_WHOLE_RATES_SQL,
    jobs.dm_host_neighbourhood: sql.HOST_AREA_KPIS_SQL,
    jobs.dm_host_neighbourhood_every_version: sql.HOST_AREA_KPIS_EVERY_VERSION_SQL,
    jobs.lga_top_bottom_demographics: sql.TOP_BOTTOM_AREAS_SQL,
    jobs.lga_top_bottom_demographics_nulls_ranked: sql.TOP_BOTTOM_AREAS_NULLS_RANKED_SQL,
    jobs.age_revenue_points: sql.AGE_REVENUE_POINTS_SQL,
    jobs.age_revenue_regression: sql.AGE_REVENUE_LINE_SQL,
    jobs.best_listing_type: sql.BEST_LISTING_TYPE_SQL,
    jobs.multi_listing_hosts: sql.MULTI_LISTING_HOSTS_SQL,
    jobs.host_concentration: sql.HOST_CONCENTRATION_SQL,
    jobs.single_listing_host_count: sql.SINGLE_LISTING_HOSTS_SQL,
    jobs.mortgage_coverage: sql.MORTGAGE_COVERAGE_SQL,
    jobs.mortgage_coverage_per_area: sql.MORTGAGE_COVERAGE_PER_AREA_SQL,
    jobs.census_lga_profile: sql.CENSUS_PROFILE_SQL,
    jobs.silver_quality_checks: sql.SILVER_CHECKS_SQL,
    jobs.listing_month_grain_violations: sql.GRAIN_VIOLATIONS_SQL,
    jobs.host_attribute_conflicts: sql.HOST_CONFLICTS_SQL,
    jobs.unmapped_neighbourhoods: sql.UNMAPPED_SQL,
    jobs.ambiguous_suburbs: sql.AMBIGUOUS_SUBURBS_SQL,
    jobs.history_integrity_checks: sql.HISTORY_INTEGRITY_SQL,
    jobs.superhost_transitions: sql.SUPERHOST_TRANSITIONS_SQL,
    jobs.neighbourhood_occupancy_monthly: sql.OCCUPANCY_SQL,
    jobs.listing_price_changes: sql.PRICE_CHANGES_SQL,
    jobs.neighbourhood_listing_churn: sql.CHURN_SQL,
    jobs.host_portfolio_monthly: sql.HOST_PORTFOLIO_SQL,
    jobs.area_revenue_per_resident: sql.REVENUE_PER_RESIDENT_SQL,
    jobs.host_tenure_cohort_revenue: sql.TENURE_COHORTS_SQL,
    jobs.room_type_mix_by_area: sql.ROOM_MIX_SQL,
    jobs.review_subscores_by_property: sql.REVIEW_SUBSCORES_SQL,
    jobs.top_hosts_by_revenue: sql.TOP_HOSTS_SQL,
    jobs.area_trailing_12m_revenue: sql.TRAILING_REVENUE_SQL,
    jobs.late_rows_per_load: sql.LATE_ROWS_SQL,
    jobs.listing_survival_by_cohort: sql.LISTING_SURVIVAL_SQL,
    jobs.listing_price_benchmark: sql.PRICE_BENCHMARK_SQL,
    jobs.price_outlier_quarantine: sql.PRICE_OUTLIERS_SQL,
    jobs.superhost_effect: sql.SUPERHOST_EFFECT_SQL,
    jobs.published_month_restatements: sql.RESTATED_MONTHS_SQL,
    jobs.host_history_repair: sql.REPAIRED_HOSTS_SQL,
    jobs.gated_file_release: sql.FILE_RELEASE_SQL,
}


@pytest.mark.parametrize("job", list(PAIRS), ids=lambda f: f.__name__)
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, job, tables):
    folder = os.path.join(data_root, tables)
    df = job(spark, folder)
    cols, expected = duck_rows(folder, PAIRS[job])
    assert df.columns == cols
    assert diff_rows([tuple(r) for r in df.collect()], expected) == []
