"""Declared column lists and types of the listing tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 listing columns every monthly file is conformed to, in table order.
LISTING_COLUMNS = [
    "listing_id", "scrape_id", "scraped_date", "host_id", "host_name", "host_since",
    "host_is_superhost", "host_neighbourhood", "listing_neighbourhood", "property_type",
    "room_type", "accommodates", "price", "has_availability", "availability_30",
    "number_of_reviews", "review_scores_rating", "review_scores_accuracy",
    "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication",
    "review_scores_value",
]

SCORE_COLUMNS = [
    "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
    "review_scores_checkin", "review_scores_communication", "review_scores_value",
]

MONEY = T.DecimalType(18, 2)

# Typed listing columns after conforming: how each of the 22 columns is read.
TYPED_LISTING = {
    "listing_id": T.LongType(), "scrape_id": T.LongType(), "scraped_date": T.DateType(),
    "host_id": T.LongType(), "host_name": T.StringType(), "host_since": T.DateType(),
    "host_is_superhost": T.BooleanType(), "host_neighbourhood": T.StringType(),
    "listing_neighbourhood": T.StringType(), "property_type": T.StringType(),
    "room_type": T.StringType(), "accommodates": T.IntegerType(), "price": MONEY,
    "has_availability": T.BooleanType(), "availability_30": T.IntegerType(),
    "number_of_reviews": T.IntegerType(), "review_scores_rating": MONEY,
    "review_scores_accuracy": MONEY, "review_scores_cleanliness": MONEY,
    "review_scores_checkin": MONEY, "review_scores_communication": MONEY,
    "review_scores_value": MONEY,
}

# The raw listings table as loaded from files: numbers as a CSV reader infers them,
# dates and flags as file text, plus lineage columns.
RAW_LISTING_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("scrape_id", T.StringType()),
    T.StructField("scraped_date", T.StringType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("host_name", T.StringType()),
    T.StructField("host_since", T.StringType()),
    T.StructField("host_is_superhost", T.StringType()),
    T.StructField("host_neighbourhood", T.StringType()),
    T.StructField("listing_neighbourhood", T.StringType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("room_type", T.StringType()),
    T.StructField("accommodates", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("has_availability", T.StringType()),
    T.StructField("availability_30", T.IntegerType()),
    T.StructField("number_of_reviews", T.IntegerType()),
    T.StructField("review_scores_rating", T.DoubleType()),
    T.StructField("review_scores_accuracy", T.DoubleType()),
    T.StructField("review_scores_cleanliness", T.DoubleType()),
    T.StructField("review_scores_checkin", T.DoubleType()),
    T.StructField("review_scores_communication", T.DoubleType()),
    T.StructField("review_scores_value", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

RAW_COLUMNS = [f.name for f in RAW_LISTING_SCHEMA.fields]

# Header names that mean the listing's area when the canonical name is absent.
NEIGHBOURHOOD_ALIAS = ("neighbourhood_cleansed", "listing_neighbourhood")

# Open end of a validity interval.
OPEN_END = "9999-12-31"
