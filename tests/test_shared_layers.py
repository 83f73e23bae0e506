"""Jobs over the same files share their staged layers, which can be removed."""

from __future__ import annotations

import os
import shutil

from lodgeflow import jobs
from lodgeflow.session import checkpoint_root


def _staged(spark) -> set[str]:
    folder = f"{checkpoint_root(spark).removeprefix('file:')}/lodgeflow"
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_a_second_mart_stages_nothing(spark, small):
    before = _staged(spark)
    first = sorted(jobs.dm_property_type(spark, small, as_of="2021-08-01").collect(), key=str)
    staged = _staged(spark)
    assert staged > before
    assert sorted(jobs.dm_property_type(spark, small, as_of="2021-08-01").collect(), key=str) == first
    jobs.dm_host_neighbourhood(spark, small, as_of="2021-08-01").count()
    assert _staged(spark) == staged
    jobs.release_layers(spark)
    assert not _staged(spark) & (staged - before)
    assert sorted(jobs.dm_property_type(spark, small, as_of="2021-08-01").collect(), key=str) == first


def test_layers_removed_by_others_are_staged_again(spark, small):
    rows = jobs.dm_host_neighbourhood(spark, small, as_of="2021-08-02").count()
    staged = _staged(spark)
    # Scratch space that an operator cleared: only folders that this test's process made.
    for name in staged:
        if name.startswith("listings-clean-"):
            shutil.rmtree(f"{checkpoint_root(spark).removeprefix('file:')}/lodgeflow/{name}")
    assert jobs.dm_host_neighbourhood(spark, small, as_of="2021-08-02").count() == rows


def test_changed_files_are_read_again(spark, small, odd, scratch):
    folder = f"{scratch}/tables"
    shutil.copytree(small, folder, copy_function=shutil.copyfile)  # without read-only modes
    rows = jobs.dm_property_type(spark, folder).count()
    shutil.copyfile(f"{odd}/listing_scrapes.parquet", f"{folder}/listing_scrapes.parquet")
    spark.catalog.refreshByPath(folder)
    expected = jobs.dm_property_type(spark, odd).count()
    assert rows != expected == jobs.dm_property_type(spark, folder).count()
