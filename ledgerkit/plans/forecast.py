"""Demand forecast: how often each product will sell in the coming months.

A forecast is a product's recent monthly level times the season's factor. Levels
come from single products; factors come from all products together, because
one product sells too rarely for a seasonal pattern of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.dates import month_start

# Months that make up a product's level.
LEVEL_MONTHS = 24


def product_demand_forecast(sold: DataFrame, products: DataFrame, first_month: str = "2024-10-01", months: int = 3) -> DataFrame:
    """``units`` expected for every known product that sold before ``first_month``, for each of ``months`` months.

    ``sold`` has a row per unit, with ``product_id`` and ``timestamp``; only
    units before ``first_month`` count. A product's level is its mean over the
    last ``LEVEL_MONTHS`` months, or since its first sale if that is later. A
    month's factor is its mean share of whole years before ``first_month``,
    and 1 without a whole year.
    """
    start = F.lit(first_month).cast("date")
    # Months back from first_month: 1 is the last one before it.
    back = F.months_between(start, month_start("timestamp")).cast("int")
    history = sold.filter(F.col("timestamp") < start).groupBy("product_id", back.alias("back")).agg(F.count("*").alias("units"))
    level = history.groupBy("product_id").agg(
        (F.coalesce(F.sum(F.when(F.col("back") <= LEVEL_MONTHS, F.col("units"))), F.lit(0))
         / F.least(F.lit(LEVEL_MONTHS), F.max("back"))).alias("level"))

    year = Window.partitionBy("year")
    factors = (history.groupBy("back").agg(F.sum("units").alias("units"))
               .withColumn("year", F.floor((F.col("back") - 1) / 12))
               .withColumns({"mean": F.avg("units").over(year), "n": F.count("*").over(year)}).filter("n = 12")
               .groupBy((F.col("back") % 12).alias("season")).agg(F.avg(F.col("units") / F.col("mean")).alias("factor")))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead")
    return (level.join(products.select(F.col("id").alias("product_id")).distinct(), "product_id", "left_semi")
            .select("product_id", "level", ahead).withColumn("season", F.pmod(-F.col("ahead"), F.lit(12)))
            # Twelve rows at most.
            .join(F.broadcast(factors), "season", "left")
            .select("product_id", F.add_months(start, F.col("ahead")).alias("month"),
                    (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("units")))
