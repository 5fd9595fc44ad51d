"""Price models: a hedonic sale price model and a district growth forecast.

The hedonic model is a Spark MLlib linear regression of log price on
location, property type, tenure, build status and sale month, so fitting
is distributed over the sales.  The growth forecast fits each district's
log mean price against the year by weighted least squares; the fit needs
only five sums per district, computed with one aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATEGORICAL = ["district", "property_type", "tenure", "build_status"]
PRICE = "sale_price_gbp"


def model_frame(enriched: DataFrame) -> DataFrame:
    """Sales with the model's inputs; unknown categories become 'unknown'."""
    return enriched.select(
        "transaction_id", "sale_date", PRICE,
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        ((F.col("sale_year") - 1995) * 12 + F.col("sale_month")).cast("double").alias("month_index"),
        F.col("sale_year").cast("string").alias("year_key"),
    )


def hedonic_pipeline(reg: float = 0.01) -> Pipeline:
    cats = [*CATEGORICAL, "year_key"]
    indexer = StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_vec" for c in cats],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + ["month_index"], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="log_price", predictionCol="log_pred",
                          regParam=reg, elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def fit_hedonic(train: DataFrame, reg: float = 0.01):
    """Fit the log-price model on priced sales."""
    priced = model_frame(train).filter(F.col(PRICE) > 0).withColumn("log_price", F.log(F.col(PRICE)))
    return hedonic_pipeline(reg).fit(priced)


def value_sales(model, enriched: DataFrame) -> DataFrame:
    """Model value of every sale, with the recorded price and the relative gap."""
    scored = model.transform(model_frame(enriched))
    value = F.round(F.exp(F.col("log_pred")), 0)
    return scored.select(
        "transaction_id", "sale_date", *CATEGORICAL, PRICE,
        value.alias("model_value_gbp"),
        F.try_divide(F.col(PRICE) - value, value).alias("price_vs_model"),
    )


def hedonic_price_model(enriched: DataFrame, reg: float = 0.01) -> DataFrame:
    """Fit on all priced sales and value every sale."""
    return value_sales(fit_hedonic(enriched, reg), enriched)


def district_growth_forecast(enriched: DataFrame, min_years: int = 3) -> DataFrame:
    """Next year's mean price growth per district from its price history.

    Fits log(mean price) = a + g * year per district, weighting each year by
    its sales, and forecasts growth exp(g) - 1 for the year after the last
    observed one.  Districts with fewer than ``min_years`` years have a NULL forecast.
    """
    yearly = enriched.filter(F.col("district").isNotNull() & (F.col(PRICE) > 0)).groupBy("district", "sale_year").agg(
        F.count(F.lit(1)).alias("n"), F.avg(PRICE).alias("mean")
    )
    x = F.col("sale_year").cast("double")
    y = F.log("mean")
    w = F.col("n").cast("double")
    last = Window.partitionBy("district").orderBy(F.col("sale_year").desc())
    yearly = yearly.withColumn("_rank", F.row_number().over(last))
    fit = yearly.groupBy("district").agg(
        F.sum(w).alias("sw"), F.sum(w * x).alias("swx"), F.sum(w * y).alias("swy"),
        F.sum(w * x * x).alias("swxx"), F.sum(w * x * y).alias("swxy"),
        F.count(F.lit(1)).alias("years_used"),
        F.max("sale_year").alias("last_year"),
        F.max(F.when(F.col("_rank") == 1, F.col("mean"))).alias("last_avg_price_gbp"),
        F.max(F.when(F.col("_rank") == 2, F.col("mean"))).alias("_prev_mean"),
        F.max(F.when(F.col("_rank") == 2, F.col("sale_year"))).alias("_prev_year"),
    )
    denom = F.col("sw") * F.col("swxx") - F.col("swx") * F.col("swx")
    slope = F.when(
        F.col("years_used") >= min_years, F.try_divide(F.col("sw") * F.col("swxy") - F.col("swx") * F.col("swy"), denom)
    )
    growth = (F.exp(slope) - F.lit(1.0)) * F.lit(100.0)
    return fit.select(
        "district",
        "last_year",
        (F.col("last_year") + 1).alias("forecast_year"),
        "years_used",
        "last_avg_price_gbp",
        F.when(F.col("_prev_year") == F.col("last_year") - 1,
               (F.col("last_avg_price_gbp") / F.col("_prev_mean") - 1) * 100).alias("last_growth_pct"),
        growth.alias("forecast_growth_pct"),
        (F.col("last_avg_price_gbp") * F.exp(slope)).alias("forecast_avg_price_gbp"),
    )
