"""Listing CSV loads from hand-written files, and census and lookup loaders."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from lodgeflow.sources.lookups import ingest_census, ingest_lga_codes, ingest_lga_suburbs

# Made-up listing exports: two layouts, padded and mixed-case names, the area under its
# alternative name, an extra column, no host_name, and dirty values.
FILE_A = ("landing/listings/f1/12_2020.csv",
          "listing_id,scraped_date,host_id,host_name, PRICE ,neighbourhood_cleansed,extra,has_availability\n"
          "1,2020-05-11,10,Ann,100.0,Nalbrook,x,t\n"
          "2,5/3/2020,10,NaN,NaN,Nalbrook,y,f\n"
          "3,31/02/2020,11,\" Bo, B \",50,Torwick,z,N/A\n")
FILE_B = ("landing/listings/f1/01_2021.CSV",
          "has_availability,host_id,listing_id,scraped_date,listing_neighbourhood\n"
          "t,12,4,,Ulnorton\n")


def _write(root, files):
    manifest = []
    for rel, text in files:
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        manifest.append((rel, text.split("\n", 1)[0]))
    return manifest


def test_census_payload_omits_empty_cells(spark):
    df = spark.createDataFrame([("LGA10050", 5, None, 2.5)], "LGA_CODE_2016 string, Tot_P_P bigint, Age_x bigint, Avg double")
    r = ingest_census(df, "g01.csv").first()
    assert r.lga_code == "LGA10050" and json.loads(r.payload) == {"Tot_P_P": 5, "Avg": 2.5}
    assert r.source_file == "g01.csv" and r.loaded_at is not None


def test_census_without_code_column_fails(spark):
    df = spark.createDataFrame([("x", 1)], "area string, Tot_P_P bigint")
    with pytest.raises(ValueError, match="lga_code"):
        ingest_census(df, "g01.csv")


def test_lookups_find_columns_by_name(spark):
    codes = spark.createDataFrame([("10050", "Albury", 1)], "LGA_CODE_X string, LGA_NAME_Y string, other int")
    assert tuple(ingest_lga_codes(codes, "c.csv").select("lga_code", "lga_name").first()) == ("10050", "Albury")
    sub = spark.createDataFrame([(None, "ALBURY", "SUBURB A")], "`Unnamed: 0` string, LGA_NAME string, SUBURB_NAME string")
    out = ingest_lga_suburbs(sub, "s.csv")
    assert out.columns == ["lga_name", "suburb_name", "source_file", "loaded_at"]
    assert tuple(out.select("lga_name", "suburb_name").first()) == ("ALBURY", "SUBURB A")
