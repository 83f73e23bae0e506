"""Runnable jobs: each takes a session and the folder of source tables and returns the
job's result as a DataFrame (lazy; the caller decides to show, count or write it).

The folder holds ``listing_scrapes``, ``landing_files``, ``census_g01``,
``census_g02``, ``lga_codes`` and ``lga_suburbs`` as Parquet. Jobs that write tables
write under the session's checkpoint folder and return what they wrote. ``as_of`` is the run
date, which stands in for scrape dates that are missing (today when unset): a rerun with
the same date gives the same rows.

Jobs with a ``target`` also store their result in that folder, when it is given, and return
it as stored: loads append to the table there, other tables get a new current version,
and histories merge the months that arrived since the last run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.plans import analyses, audits, bronze, demand, estimates, insights, marts, models, pricing, raw, releases, reports, restatements
from lodgeflow.plans.warehouse import ListingWarehouse, refresh_warehouse
from lodgeflow.plans.analyses import REPORT_END, REPORT_START
from lodgeflow.session import fresh_folder, remove_staged, stage_table, staged_intact
from lodgeflow.sources import landing
from lodgeflow.sources.tables import SourceTables
from lodgeflow.sources.versioned import append_rows, merge_history, replace_table

RunDate = dt.date | str | None


def _wh(spark: SparkSession, folder: str, **kwargs) -> ListingWarehouse:
    return ListingWarehouse.from_folder(spark, folder, **kwargs)


#: Warehouses whose staged layers later jobs of this process read again, latest last.
_SHARED: dict[tuple, ListingWarehouse] = {}
MOST_SHARED = 4


def _gold(spark: SparkSession, folder: str, as_of: RunDate = None, latest_prior: bool = True) -> ListingWarehouse:
    """A warehouse that stages its clean rows once, for jobs building the gold fact,
    which reads them in nine branches (fact, four histories, four probe sets).

    Jobs over the same files and run date share it, and so the layers it has staged.
    """
    sources = SourceTables(spark, folder)
    run_date = str(as_of or dt.date.today())
    key = (spark.sparkContext.applicationId, folder, run_date, latest_prior, sources.state("listing_scrapes", "lga_suburbs", "lga_codes", "census_g01", "census_g02"))
    if key in _SHARED and not staged_intact(spark):
        _SHARED.clear()
    wh = _SHARED.pop(key, None) or ListingWarehouse(sources, as_of=run_date, latest_prior=latest_prior, stage_clean=True)
    _SHARED[key] = wh
    while len(_SHARED) > MOST_SHARED:
        del _SHARED[next(iter(_SHARED))]
    return wh


def release_layers(spark: SparkSession) -> None:
    """Remove everything that jobs of this process have staged. Results that were not written elsewhere are lost."""
    _SHARED.clear()
    remove_staged(spark)


# Raw and bronze ---------------------------------------------------------------------

def latest_file_loads(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).current


def distinct_current_rows(spark: SparkSession, folder: str) -> DataFrame:
    return raw.distinct_current_rows(_wh(spark, folder).current)


def file_load_history(spark: SparkSession, folder: str) -> DataFrame:
    return raw.file_load_history(_wh(spark, folder).raw)


def raw_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return raw.raw_missing_profile(_wh(spark, folder).current)


def date_parse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Store the unreadable dates in a table of their own and return it."""
    return stage_table(raw.date_parse_quarantine(_wh(spark, folder).current), "date-quarantine")


def bronze_listings(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    rows = bronze.bronze_listings(_wh(spark, folder).current)
    return replace_table(rows, target) if target else rows


def bronze_lga_suburb(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    rows = bronze.bronze_lga_suburb(_wh(spark, folder).suburbs)
    return replace_table(rows, target) if target else rows


def ingest_census_g01(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    rows = _wh(spark, folder).census_g01
    return append_rows(rows, target) if target else rows


def ingest_census_g02(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    rows = _wh(spark, folder).census_g02
    return append_rows(rows, target) if target else rows


def ingest_lga_codes(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    rows = _wh(spark, folder).codes
    return append_rows(rows, target) if target else rows


def ingest_lga_suburbs(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    rows = _wh(spark, folder).suburbs
    return append_rows(rows, target) if target else rows


# Silver -----------------------------------------------------------------------------

def listings_clean(spark: SparkSession, folder: str, as_of: RunDate = None, target: str | None = None) -> DataFrame:
    rows = _wh(spark, folder, as_of=as_of).clean
    return replace_table(rows, target) if target else rows


def fact_listings_monthly(spark: SparkSession, folder: str, as_of: RunDate = None, target: str | None = None) -> DataFrame:
    rows = _wh(spark, folder, as_of=as_of).fact
    return replace_table(rows, target, "month_start") if target else rows


def dim_hosts(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return _wh(spark, folder, as_of=as_of).dim_hosts


def dim_location(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return _wh(spark, folder, as_of=as_of).dim_location


def dim_property(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return _wh(spark, folder, as_of=as_of).dim_property


def dim_roomtype(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return _wh(spark, folder, as_of=as_of).dim_roomtype


# Histories and gold -----------------------------------------------------------------

def snapshot_host(spark: SparkSession, folder: str, as_of: RunDate = None, target: str | None = None) -> DataFrame:
    rows = _wh(spark, folder, as_of=as_of).host_history
    return merge_history(rows, "host_id", target) if target else rows


def snapshot_location(spark: SparkSession, folder: str, as_of: RunDate = None, target: str | None = None) -> DataFrame:
    rows = _wh(spark, folder, as_of=as_of).location_history
    return merge_history(rows, "host_neighbourhood", target) if target else rows


def snapshot_property(spark: SparkSession, folder: str, as_of: RunDate = None, target: str | None = None) -> DataFrame:
    rows = _wh(spark, folder, as_of=as_of).property_history
    return merge_history(rows, "property_type", target) if target else rows


def snapshot_roomtype(spark: SparkSession, folder: str, as_of: RunDate = None, target: str | None = None) -> DataFrame:
    rows = _wh(spark, folder, as_of=as_of).roomtype_history
    return merge_history(rows, "room_type", target) if target else rows


def dim_host_scd(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return _gold(spark, folder, as_of=as_of).dim_host_scd


def dim_location_scd(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return _gold(spark, folder, as_of=as_of).dim_location_scd


def dim_property_scd(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return _gold(spark, folder, as_of=as_of).dim_property_scd


def dim_roomtype_scd(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return _gold(spark, folder, as_of=as_of).dim_roomtype_scd


def fact_listings_monthly_scd(spark: SparkSession, folder: str, as_of: RunDate = None, target: str | None = None) -> DataFrame:
    rows = _gold(spark, folder, as_of=as_of).fact_scd
    return replace_table(rows, target, "month_start") if target else rows


def fact_listings_monthly_scd_oldest_prior(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    """The gold fact choosing, in a gap between versions, the oldest earlier version."""
    return _gold(spark, folder, as_of=as_of, latest_prior=False).fact_scd


# Marts ------------------------------------------------------------------------------

def dm_listing_neighbourhood(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    mart = _gold(spark, folder, as_of=as_of).listing_neighbourhood_mart
    return marts.publish(spark, mart, "dm_listing_neighbourhood")


def dm_listing_neighbourhood_whole_rates(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    """The neighbourhood mart with whole-number active and superhost rates."""
    return marts.listing_neighbourhood_mart(_gold(spark, folder, as_of=as_of).fact_enriched, literal=True)


def dm_property_type(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    mart = _gold(spark, folder, as_of=as_of).property_type_mart
    return marts.publish(spark, mart, "dm_property_type")


def dm_property_type_whole_rates(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    """The property-type mart with whole-number active and superhost rates."""
    return marts.property_type_mart(_gold(spark, folder, as_of=as_of).fact_enriched, literal=True)


def dm_host_neighbourhood(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    mart = _gold(spark, folder, as_of=as_of).host_neighbourhood_mart
    return marts.publish(spark, mart, "dm_host_neighbourhood")


def dm_host_neighbourhood_every_version(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    """The host-area mart joining every location version of a neighbourhood name."""
    wh = _gold(spark, folder, as_of=as_of)
    return marts.host_neighbourhood_mart_every_version(wh.fact_scd, wh.dim_location_scd)


# Analyses ---------------------------------------------------------------------------

def lga_top_bottom_demographics(spark: SparkSession, folder: str, as_of: RunDate = None, start: RunDate = REPORT_START,
                                end: RunDate = REPORT_END, k: int = 3) -> DataFrame:
    wh = _gold(spark, folder, as_of=as_of)
    return analyses.lga_top_bottom_demographics(wh.host_neighbourhood_mart, wh.codes, wh.census_g01, wh.census_g02,
                                                start, end, k)


def lga_top_bottom_demographics_nulls_ranked(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    """Best and worst areas where areas without a revenue figure rank first from the top."""
    wh = _gold(spark, folder, as_of=as_of)
    return analyses.lga_top_bottom_demographics(wh.host_neighbourhood_mart, wh.codes, wh.census_g01,
                                                wh.census_g02, rank_nulls=True)


def age_revenue_points(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    wh = _gold(spark, folder, as_of=as_of)
    return analyses.age_revenue_points(wh.listing_neighbourhood_mart, wh.suburbs, wh.codes, wh.census_g02)


def age_revenue_regression(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return analyses.age_revenue_regression(age_revenue_points(spark, folder, as_of))


def best_listing_type(spark: SparkSession, folder: str, as_of: RunDate = None, start: RunDate = REPORT_START,
                      end: RunDate = REPORT_END, k: int = 5) -> DataFrame:
    wh = _gold(spark, folder, as_of=as_of)
    return analyses.best_listing_type(wh.listing_neighbourhood_mart, wh.fact_scd, start, end, k)


def multi_listing_hosts(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return analyses.multi_listing_hosts(_wh(spark, folder, as_of=as_of).fact)


def host_concentration(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return analyses.host_concentration(multi_listing_hosts(spark, folder, as_of))


def single_listing_host_count(spark: SparkSession, folder: str, as_of: RunDate = None, start: RunDate = REPORT_START,
                              end: RunDate = REPORT_END) -> DataFrame:
    return analyses.single_listing_host_count(_wh(spark, folder, as_of=as_of).fact, start, end)


def mortgage_coverage(spark: SparkSession, folder: str, as_of: RunDate = None, start: RunDate = REPORT_START,
                      end: RunDate = REPORT_END) -> DataFrame:
    wh = _wh(spark, folder, as_of=as_of)
    return analyses.mortgage_coverage(wh.fact, wh.codes, wh.census_g02, start, end)


def mortgage_coverage_per_area(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    """Mortgage coverage testing one listing per host within each area."""
    wh = _wh(spark, folder, as_of=as_of)
    return analyses.mortgage_coverage(wh.fact, wh.codes, wh.census_g02, per_area=True)


def census_lga_profile(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return analyses.census_lga_profile(wh.codes, wh.census_g01, wh.census_g02)


# Audits -----------------------------------------------------------------------------

def silver_quality_checks(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return audits.silver_quality_checks(_wh(spark, folder, as_of=as_of))


def listing_month_grain_violations(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return audits.listing_month_grain_violations(_wh(spark, folder, as_of=as_of).clean)


def host_attribute_conflicts(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return audits.host_attribute_conflicts(_wh(spark, folder, as_of=as_of).dim_hosts)


def unmapped_neighbourhoods(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    wh = _wh(spark, folder, as_of=as_of)
    return audits.unmapped_neighbourhoods(wh.clean, wh.suburbs, wh.codes)


def ambiguous_suburbs(spark: SparkSession, folder: str) -> DataFrame:
    return audits.ambiguous_suburbs(_wh(spark, folder).suburbs)


def history_integrity_checks(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    wh = _gold(spark, folder, as_of=as_of)
    return audits.history_integrity_checks({
        "host": (wh.host_history, "host_id"),
        "location": (wh.location_history, "host_neighbourhood"),
        "property": (wh.property_history, "property_type"),
        "roomtype": (wh.roomtype_history, "room_type"),
    })


def superhost_transitions(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return audits.superhost_transitions(_wh(spark, folder, as_of=as_of).host_history)


def late_rows_per_load(spark: SparkSession, folder: str) -> DataFrame:
    return raw.late_rows_per_load(_wh(spark, folder).raw)


# Insights ---------------------------------------------------------------------------

def neighbourhood_occupancy_monthly(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return insights.neighbourhood_occupancy_monthly(_wh(spark, folder, as_of=as_of).fact)


def listing_price_changes(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return insights.listing_price_changes(_wh(spark, folder, as_of=as_of).clean)


def neighbourhood_listing_churn(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return insights.neighbourhood_listing_churn(_wh(spark, folder, as_of=as_of).fact)


def host_portfolio_monthly(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return insights.host_portfolio_monthly(_wh(spark, folder, as_of=as_of).fact)


def area_revenue_per_resident(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    wh = _wh(spark, folder, as_of=as_of)
    return insights.area_revenue_per_resident(wh.fact, wh.codes, wh.census_g01)


def host_tenure_cohort_revenue(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return insights.host_tenure_cohort_revenue(_wh(spark, folder, as_of=as_of).clean)


def room_type_mix_by_area(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return insights.room_type_mix_by_area(_gold(spark, folder, as_of=as_of).fact_scd)


def review_subscores_by_property(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return insights.review_subscores_by_property(_wh(spark, folder, as_of=as_of).clean)


def top_hosts_by_revenue(spark: SparkSession, folder: str, as_of: RunDate = None, start: RunDate = REPORT_START,
                         end: RunDate = REPORT_END, k: int = 10) -> DataFrame:
    return insights.top_hosts_by_revenue(_wh(spark, folder, as_of=as_of).fact, start, end, k)


def area_trailing_12m_revenue(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return insights.area_trailing_12m_revenue(_wh(spark, folder, as_of=as_of).fact)


def host_revenue_concentration(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return insights.host_revenue_concentration(_wh(spark, folder, as_of=as_of).fact)


def price_band_occupancy(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return insights.price_band_occupancy(_wh(spark, folder, as_of=as_of).fact)


def host_name_changes(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return insights.host_name_changes(_wh(spark, folder, as_of=as_of).host_history)


def listing_price_benchmark(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return pricing.listing_price_benchmark(_wh(spark, folder, as_of=as_of).clean)


def price_outlier_quarantine(spark: SparkSession, folder: str, as_of: RunDate = None, factor: int = pricing.OUTLIER_FACTOR,
                             target: str | None = None) -> DataFrame:
    """Store the monthly fact without absurd prices and return the rows that were taken out."""
    fact = _wh(spark, folder, as_of=as_of).fact
    _, outliers = pricing.quarantine_price_outliers(fact, target or fresh_folder(spark, "price-quarantine"), factor)
    return outliers.select("listing_id", "month_start", "host_id", "price", "typical_price", "est_revenue")


def neighbourhood_nights_forecast(spark: SparkSession, folder: str, last_month: RunDate = "2021-03-01") -> DataFrame:
    return demand.nights_forecast(demand.area_nights(_wh(spark, folder).clean), last_month)


def superhost_effect(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    wh = _wh(spark, folder, as_of=as_of)
    return demand.superhost_effect(audits.superhost_transitions(wh.host_history), wh.fact)


def published_month_restatements(spark: SparkSession, folder: str, closed_at: dt.datetime | str = "2021-01-31 00:00:00", as_of: RunDate = None,
                                 target: str | None = None) -> DataFrame:
    """Bring the monthly fact in ``target`` up to date; return the published figures that changed."""
    return restatements.restate_published_months(SourceTables(spark, folder).listing_scrapes, target or fresh_folder(spark, "monthly-fact"), closed_at,
                                                 as_of or dt.date.today())


def host_history_repair(spark: SparkSession, folder: str, closed_at: dt.datetime | str = "2021-01-31 00:00:00", last_day: RunDate = "2020-12-31",
                        target: str | None = None) -> DataFrame:
    """Repair the host history in ``target`` after late and corrected files; return the versions that changed."""
    return restatements.repair_host_history(SourceTables(spark, folder).listing_scrapes, target or fresh_folder(spark, "host-history"), closed_at, last_day)


def gated_file_release(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Release the new loads that hold up against their feed's last good one to ``target``; return the verdicts."""
    return releases.release_new_loads(SourceTables(spark, folder).listing_scrapes, target or fresh_folder(spark, "released-files"))


def reporting_window_pack(spark: SparkSession, folder: str, as_of: RunDate = None, start: RunDate = "2020-07-01", end: RunDate = "2021-06-30",
                          k: int = 5) -> DataFrame:
    """The business analyses of one reporting window, a financial year unless set, as one long report.

    All of them read the same staged rows, so the raw rows are parsed once.
    """
    window = {"as_of": as_of, "start": start, "end": end}
    wh = _gold(spark, folder, as_of=as_of)
    return reports.long_report({
        "lga_top_bottom_demographics": (lga_top_bottom_demographics(spark, folder, k=k, **window), ["lga_name", "lga_code"]),
        "best_listing_type": (best_listing_type(spark, folder, k=k, **window), ["listing_neighbourhood", "property_type", "room_type", "accommodates"]),
        "single_listing_host_count": (analyses.single_listing_host_count(wh.fact, start, end), []),
        "mortgage_coverage": (analyses.mortgage_coverage(wh.fact, wh.codes, wh.census_g02, start, end), ["lga_name"]),
        "top_hosts_by_revenue": (insights.top_hosts_by_revenue(wh.fact, start, end, k), ["position"]),
    })


# Landing listing --------------------------------------------------------------------

def landing_file_periods(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_file_periods(SourceTables(spark, folder).landing_files)


def file_header_mapping(spark: SparkSession, folder: str) -> DataFrame:
    files = SourceTables(spark, folder).landing_files
    return landing.file_header_mapping(landing.landing_file_periods(files), files)


# Estimates and models ---------------------------------------------------------------

def approx_distinct_hosts_by_neighbourhood(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return estimates.approx_distinct_hosts_by_neighbourhood(_wh(spark, folder, as_of=as_of).fact)


def approx_median_price_by_neighbourhood(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return estimates.approx_median_price_by_neighbourhood(_wh(spark, folder, as_of=as_of).fact)


def approx_heavy_hosts(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return estimates.approx_heavy_hosts(_wh(spark, folder, as_of=as_of).clean)


def host_account_clusters(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return estimates.host_account_clusters(_wh(spark, folder, as_of=as_of).clean)


def area_revenue_census_model(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    wh = _gold(spark, folder, as_of=as_of)
    return models.area_revenue_census_model(spark, wh.host_neighbourhood_mart, wh.codes, wh.census_g02)


def stays_model_by_listing_type(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    wh = _wh(spark, folder, as_of=as_of)
    return models.stays_model_by_listing_type(wh.fact, wh.codes)


# Whole refreshes --------------------------------------------------------------------

def bronze_passthrough(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store unchanged bronze copies of the census tables and area codes, each in a folder of its
    name in ``target`` (a new one under the checkpoint folder when unset); report their rows."""
    wh = _wh(spark, folder)
    target = target or fresh_folder(spark, "bronze-copies")
    copies = {"bronze_census_g01": wh.census_g01, "bronze_census_g02": wh.census_g02, "bronze_lga_codes": wh.codes}
    rows = [(name, replace_table(bronze.bronze_copy(df), f"{target}/{name}").count()) for name, df in copies.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def warehouse_refresh(spark: SparkSession, folder: str, as_of: RunDate = None, target: str | None = None) -> DataFrame:
    """Bring the warehouse in ``target`` up to date (a new one under the checkpoint folder
    when unset); one row per table."""
    return refresh_warehouse(_wh(spark, folder, as_of=as_of), target or fresh_folder(spark, "warehouse"))


def listing_survival_by_cohort(spark: SparkSession, folder: str, as_of: RunDate = None) -> DataFrame:
    return insights.listing_survival_by_cohort(_wh(spark, folder, as_of=as_of).fact)
