"""Learned models on the shop's bookings, sales and customers (Spark ML).

Features are built with DataFrame expressions, models are fitted with
``pyspark.ml`` (distributed training), and every fitted model is saved
under the run's folder. Training and scoring periods never overlap.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import month_label
from martkit.operators.dedup import first_per_key, last_per_key
from martkit.plans import analytics as A
from martkit.plans.load import valid_rentals
from martkit.plans.rules import CANCELLED, is_live

SCORING_START = dt.date(2025, 1, 1)


def _booking_features(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "rental_days": (F.datediff("return_date", "rental_date") + 1).cast("double"),
        "start_month": F.month("rental_date").cast("double"),
        "start_weekday": F.weekday("rental_date").cast("double"),
    })


def rental_price_model(rentals: DataFrame, model_path: str) -> DataFrame:
    """Predict 2025 booking prices from event type, length and start month.

    Gradient-boosted trees on the log price, trained on accepted bookings
    starting before 2025; predictions are for the accepted 2025 bookings.
    """
    data = _booking_features(rentals).withColumn("log_price", F.log(F.col("rental_price").cast("double")))
    train = data.filter(F.col("rental_date") < F.lit(SCORING_START))
    score = data.filter(F.col("rental_date") >= F.lit(SCORING_START))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="event_type", outputCol="event_idx", handleInvalid="keep"),
        VectorAssembler(inputCols=["event_idx", "rental_days", "start_month"], outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="log_price", maxDepth=5, maxIter=60, seed=11,
                     maxBins=32),
    ])
    model = pipeline.fit(train)
    model.save(model_path)
    return model.transform(score).select(
        "rental_code", F.greatest(F.exp("prediction"), F.lit(0.0)).alias("predicted_price"))


def rental_cancellation_model(raw_rentals: DataFrame, model_path: str) -> DataFrame:
    """Chance that a booking ends cancelled, for valid bookings starting in 2025.

    The label is the status of a booking's latest valid extract; features
    come only from its first valid extract (event type, length, price,
    start month and weekday, days booked ahead). A regularized logistic
    regression is trained on bookings starting before 2025.
    """
    valid, _ = valid_rentals(raw_rentals)
    first = first_per_key(valid, ["rental_code"], ["extracted_at"])
    last = last_per_key(valid.select("rental_code", "status", "extracted_at"), ["rental_code"], ["extracted_at"])
    label = last.select("rental_code", (F.col("status") == CANCELLED).cast("double").alias("label"))
    data = _booking_features(first).withColumns({
        "log_price": F.log(F.col("rental_price").cast("double")),
        "lead_days": F.datediff("rental_date", F.to_date("extracted_at")).cast("double"),
    }).join(label, "rental_code")
    train = data.filter(F.col("rental_date") < F.lit(SCORING_START))
    score = data.filter(F.col("rental_date") >= F.lit(SCORING_START))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="event_type", outputCol="event_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["event_idx"], outputCols=["event_vec"]),
        VectorAssembler(inputCols=["event_vec", "rental_days", "log_price", "start_month", "start_weekday",
                                   "lead_days"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0,
                           maxIter=50),
    ])
    model = pipeline.fit(train)
    model.save(model_path)
    return model.transform(score).select(
        "rental_code", vector_to_array("probability")[1].alias("p_cancel"))


def monthly_demand_forecast(orders: DataFrame, lines: DataFrame, products: DataFrame,
                            categories: DataFrame, horizon: int = 3) -> DataFrame:
    """Units sold per root category for the ``horizon`` months after the data ends.

    Monthly units per root category are aggregated in Spark; each root's
    series (one row per month, so bounded by the calendar) is fitted with
    a trend plus month-of-year effects in its own task.
    """
    roots = A.category_paths(categories).select("category_code", "root_code")
    live = orders.filter(is_live("status")).select("order_code", "order_date")
    units = (
        lines.filter(F.col("product_code").isNotNull()).join(live, "order_code")
        .join(products.select("product_code", "category_code"), "product_code").join(roots, "category_code")
        .groupBy("root_code", F.trunc("order_date", "month").alias("month_start"))
        .agg(F.sum("quantity").cast("double").alias("units"))
    )
    # Months are numbered from year 0 so that t % 12 + 1 is the month of the year.
    series = units.select("root_code", (F.year("month_start") * 12 + F.month("month_start") - 1).alias("t"),
                          F.month("month_start").alias("moy"), "units")
    # The data ends at the last month with any sale, the same for every root.
    end_t = int(series.agg(F.max("t")).first()[0])

    # Defined here so that workers receive it with the task, needing only numpy and pandas.
    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        """Least squares on trend plus month-of-year effects for one series; non-negative."""
        pdf = pdf.sort_values("t")
        t = pdf["t"].to_numpy(dtype=float)
        moy = pdf["moy"].to_numpy(dtype=int)

        def design(tt: np.ndarray, mm: np.ndarray) -> np.ndarray:
            seasonal = np.zeros((len(tt), 12))
            seasonal[np.arange(len(tt)), mm - 1] = 1.0
            return np.column_stack([np.ones(len(tt)), tt, seasonal[:, 1:]])

        x = design(t, moy)
        coef, *_ = np.linalg.lstsq(x, pdf["units"].to_numpy(dtype=float), rcond=None)
        future_t = np.arange(end_t + 1, end_t + horizon + 1, dtype=float)
        future_m = ((future_t.astype(int)) % 12) + 1
        pred = np.maximum(design(future_t, future_m) @ coef, 0.0)
        return pd.DataFrame({
            "root_code": pdf["root_code"].iloc[0],
            "t": future_t.astype(int),
            "units_forecast": pred,
        })

    fc = series.groupBy("root_code").applyInPandas(forecast, "root_code string, t int, units_forecast double")
    return fc.select(
        "root_code",
        month_label(F.make_date((F.col("t") / 12).cast("int"), (F.col("t") % 12 + 1).cast("int"), F.lit(1))).alias("month"),
        F.round("units_forecast", 1).alias("units_forecast"),
    )


def customer_segments(orders: DataFrame, lines: DataFrame, model_path: str, k: int = 4) -> DataFrame:
    """Buying customers clustered by recency, frequency and spend (k-means on scaled logs)."""
    rfm = A.rfm_scores(orders, lines).select("customer_code", "recency_days", "frequency", "monetary")
    data = rfm.withColumns({
        "l_recency": F.log1p(F.col("recency_days").cast("double")),
        "l_frequency": F.log1p(F.col("frequency").cast("double")),
        "l_monetary": F.log1p(F.col("monetary").cast("double")),
    })
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["l_recency", "l_frequency", "l_monetary"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", k=k, seed=5, predictionCol="segment"),
    ])
    model = pipeline.fit(data)
    model.save(model_path)
    return model.transform(data).select("customer_code", F.col("segment").cast("int"), "recency_days",
                                        "frequency", "monetary")
