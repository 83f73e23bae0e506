"""Statistical models over the marts: a census regression and a stays predictor."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.functions import columns as C
from lodgeflow.operators.lookups import bounded_broadcast, distinct_codes
from lodgeflow.plans.analyses import REPORT_END, REPORT_START, area_revenue, census_figures

CENSUS_FEATURES = {
    "Median_age_persons": "Median_age_persons",
    "Average_household_size": "Average_household_size",
    "Median_mortgage_repay_monthly": "Median_mortgage_repay_monthly",
    "Median_rent_weekly": "Median_rent_weekly",
}


def ols(rows: DataFrame, y: str, features: list[str]) -> tuple[np.ndarray | None, int, float | None]:
    """Least squares with an intercept from one pass of sufficient statistics.

    The cross-product sums (a (k+1) x (k+1) matrix, independent of the row count) are
    aggregated by Spark; only they reach the driver, where the small system is solved.
    Returns (coefficients with the intercept first, rows, R squared).
    """
    cols = ["_one", *features]
    data = rows.select(F.lit(1.0).alias("_one"), *[F.col(f).cast("double").alias(f) for f in features],
                       F.col(y).cast("double").alias("_y"))
    aggs = [F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}") for i, a in enumerate(cols)
            for j, b in enumerate(cols) if j >= i]
    aggs += [F.sum(F.col(a) * F.col("_y")).alias(f"xy_{i}") for i, a in enumerate(cols)]
    aggs += [F.sum(F.col("_y") * F.col("_y")).alias("yy"), F.count(F.lit(1)).alias("n")]
    s = data.agg(*aggs).first()
    n = int(s["n"] or 0)
    k = len(cols)
    if n <= k:
        return None, n, None
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = s[f"xx_{i}_{j}"]
    xty = np.array([s[f"xy_{i}"] for i in range(k)])
    if np.linalg.matrix_rank(xtx) < k:
        return None, n, None
    beta = np.linalg.solve(xtx, xty)
    sse = float(s["yy"] - 2 * beta @ xty + beta @ xtx @ beta)
    mean_y = xty[0] / n
    sst = float(s["yy"] - n * mean_y * mean_y)
    r2 = 1.0 - sse / sst if sst > 0 else None
    return beta, n, r2


def area_revenue_census_model(spark: SparkSession, host_mart: DataFrame, codes: DataFrame, g02: DataFrame,
                              start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Linear model of an area's mean revenue per active listing on four census figures."""
    areas = area_revenue(host_mart, start, end)
    code = bounded_broadcast(distinct_codes(codes).select(F.upper("lga_name").alias("_a"), "lga_code").distinct())
    census = bounded_broadcast(census_figures(g02, CENSUS_FEATURES))
    rows = (areas.join(code, F.upper("lga_name") == F.col("_a"))
                 .join(census, F.col("lga_code") == F.col("_code")))
    names = list(CENSUS_FEATURES)
    complete = rows.where(F.col("avg_revenue_per_active").isNotNull())
    for f in names:
        complete = complete.where(F.col(f).isNotNull())
    beta, n, r2 = ols(complete, "avg_revenue_per_active", names)
    terms = ["intercept", *names]
    values = [None] * len(terms) if beta is None else [float(b) for b in beta]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType()),
                           T.StructField("n_rows", T.LongType()), T.StructField("r_squared", T.DoubleType())])
    return spark.createDataFrame([(t, v, n, r2) for t, v in zip(terms, values)], schema)


def stays_training_rows(fact: DataFrame, codes: DataFrame) -> DataFrame:
    """Active fact rows with a price: the listing type, capacity, area and stays."""
    code = bounded_broadcast(distinct_codes(codes).select(F.upper("lga_name").alias("_a"), "lga_code")
                             .groupBy("_a").agg(F.min("lga_code").alias("lga_code")))
    rows = fact.where(F.coalesce(F.col("has_availability"), F.lit(False)) & F.col("price").isNotNull()
                      & (F.col("price") > 0))
    rows = rows.join(code, F.upper("listing_neighbourhood") == F.col("_a"), "left")
    return rows.select(
        "listing_id",
        F.coalesce(C.norm_key("property_type"), F.lit("unknown")).alias("property_type"),
        F.coalesce(C.norm_key("room_type"), F.lit("unknown")).alias("room_type"),
        F.coalesce("accommodates", F.lit(0)).cast("double").alias("accommodates"),
        F.coalesce("lga_code", F.lit("unknown")).alias("area"),
        F.log1p(F.col("price").cast("double")).alias("log_price"),
        F.col("stays_in_month").cast("double").alias("stays"))


def split_by_listing(rows: DataFrame, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Training and held-out rows: all rows of one listing are on the same side."""
    fifth = F.pmod(F.xxhash64(F.lit(seed), "listing_id"), F.lit(5))
    return rows.where(fifth != 0), rows.where(fifth == 0)


def stays_model_by_listing_type(fact: DataFrame, codes: DataFrame, seed: int = 7) -> DataFrame:
    """Predict monthly stays from listing type, capacity, area and price; rank listing types.

    A linear model over one-hot categories, capacity and log price is trained on the
    active rows of four fifths of the listings and scored on those of the others, so no
    listing is on both sides. Per (property, room, capacity) the result gives rows, mean
    actual stays, mean predicted stays and its rank, with the held-out error of the model
    next to that of always predicting the mean.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    rows = stays_training_rows(fact, codes)
    train, test = split_by_listing(rows, seed)
    cats = ["property_type", "room_type", "area"]
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                            handleInvalid="keep"),
              VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + ["accommodates", "log_price"],
                              outputCol="features"),
              LinearRegression(featuresCol="features", labelCol="stays", regParam=0.01)]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    rmse = RegressionEvaluator(labelCol="stays", predictionCol="prediction", metricName="rmse").evaluate(scored)
    mean_train = train.agg(F.avg("stays")).first()[0] or 0.0
    base = test.agg(F.sqrt(F.avg((F.col("stays") - F.lit(mean_train)) ** 2))).first()[0]
    ranked = (model.transform(rows).groupBy("property_type", "room_type", "accommodates")
              .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("stays").alias("avg_stays"),
                   F.avg("prediction").alias("predicted_stays")))
    from pyspark.sql import Window
    return ranked.select(
        "property_type", "room_type", F.col("accommodates").cast("int").alias("accommodates"), "n_rows",
        "avg_stays", "predicted_stays",
        F.rank().over(Window.orderBy(F.col("predicted_stays").desc())).alias("rank"),
        F.lit(rmse).alias("holdout_rmse"), F.lit(base).alias("baseline_rmse"))
