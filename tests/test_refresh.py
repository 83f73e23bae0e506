"""The full refresh writes every layer and a rerun over unchanged input changes nothing."""

from __future__ import annotations

import os

import pytest

from lodgeflow.plans import marts
from lodgeflow.plans.warehouse import REFRESH_ORDER, ListingWarehouse, refresh_warehouse
from lodgeflow.sources.versioned import VersionedTable


def test_refresh_twice_is_stable(spark, small, scratch):
    target = os.path.join(scratch, "warehouse")
    first = {r.table_name: r.row_count for r in refresh_warehouse(ListingWarehouse.from_folder(spark, small), target).collect()}
    hosts = sorted(VersionedTable(spark, f"{target}/dim_host_scd").read().collect(), key=str)
    second = {r.table_name: r.row_count for r in refresh_warehouse(ListingWarehouse.from_folder(spark, small), target).collect()}
    assert list(first) == REFRESH_ORDER and first == second
    assert hosts == sorted(VersionedTable(spark, f"{target}/dim_host_scd").read().collect(), key=str)
    wh = ListingWarehouse.from_folder(spark, small)
    assert first["snapshot_host"] == wh.host_history.count()
    assert first["fact_listings_monthly_scd"] == first["fact_listings_monthly"] == wh.fact.count()


def test_a_stopped_refresh_leaves_all_tables_readable(spark, small, scratch, monkeypatch):
    tables = {name: VersionedTable(spark, f"{scratch}/{name}") for name in ("listings_clean", "dm_property_type")}
    refresh_warehouse(ListingWarehouse.from_folder(spark, small), scratch)
    before = {name: table.read().count() for name, table in tables.items()}

    def stop(fact):
        return fact.selectExpr("raise_error('stopped') AS property_type")

    monkeypatch.setattr(marts, "property_type_mart", stop)
    with pytest.raises(Exception, match="stopped"):
        refresh_warehouse(ListingWarehouse.from_folder(spark, small), scratch)
    assert {name: table.read().count() for name, table in tables.items()} == before
    assert [table.current_version() for table in tables.values()] == [2, 1]
