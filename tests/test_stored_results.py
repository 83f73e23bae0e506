"""Jobs given a target folder store there what they return."""

from __future__ import annotations

from collections import Counter

import pytest

from lodgeflow import jobs
from lodgeflow.sources.versioned import HistoryStore, VersionedTable

RUN_DATE = "2021-08-01"


def _rows(df, without=("loaded_at",)) -> Counter:
    return Counter(map(str, df.drop(*without).collect()))


@pytest.mark.parametrize("job", [jobs.ingest_census_g01, jobs.ingest_census_g02, jobs.ingest_lga_codes, jobs.ingest_lga_suburbs])
def test_loads_append_to_the_raw_table(spark, odd, scratch, job):
    once = _rows(job(spark, odd))
    assert once and _rows(job(spark, odd, target=f"{scratch}/raw")) == once
    job(spark, odd, target=f"{scratch}/raw")
    assert _rows(spark.read.parquet(f"{scratch}/raw")) == once + once


@pytest.mark.parametrize("job", [jobs.bronze_listings, jobs.bronze_lga_suburb, jobs.listings_clean, jobs.fact_listings_monthly,
                                 jobs.fact_listings_monthly_scd])
def test_tables_are_replaced_by_a_new_version(spark, small, odd, scratch, job):
    dated = {} if job in (jobs.bronze_listings, jobs.bronze_lga_suburb) else {"as_of": RUN_DATE}
    run_times = ("loaded_at",) if job is jobs.bronze_lga_suburb else ()
    table = VersionedTable(spark, f"{scratch}/table")
    for version, folder in enumerate((odd, small), 1):
        expected = job(spark, folder, **dated)
        stored = job(spark, folder, target=table.path, **dated)
        assert stored.columns == expected.columns and table.current_version() == version
        assert _rows(table.read().select(*expected.columns), run_times) == _rows(expected, run_times)


@pytest.mark.parametrize("job", [jobs.snapshot_host, jobs.snapshot_location, jobs.snapshot_property, jobs.snapshot_roomtype])
def test_histories_persist_between_runs(spark, odd, scratch, job):
    expected = _rows(job(spark, odd, as_of=RUN_DATE))
    for _ in range(2):
        job(spark, odd, as_of=RUN_DATE, target=f"{scratch}/history")
        assert _rows(HistoryStore(spark, f"{scratch}/history").read()) == expected


def test_bronze_copies_equal_their_sources(spark, odd, scratch):
    counts = {r["table_name"]: r["row_count"] for r in jobs.bronze_passthrough(spark, odd, target=scratch).collect()}
    for name, load in {"bronze_census_g01": jobs.ingest_census_g01, "bronze_census_g02": jobs.ingest_census_g02,
                       "bronze_lga_codes": jobs.ingest_lga_codes}.items():
        copy, source = VersionedTable(spark, f"{scratch}/{name}").read(), load(spark, odd)
        assert _rows(copy.select(*source.columns)) == _rows(source) and counts[name] == source.count()
