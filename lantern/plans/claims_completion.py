"""How complete the claims of recent service months are, estimated from past delays.

This is the chain-ladder method: how many claims of past months had arrived after
each number of months tells how much a young month is still going to grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lantern.functions.dates import first_day, month_number, utc_date
from lantern.sources.scratch import Scratch
from lantern.sources.tables import Tables


def arrivals(claims: DataFrame) -> DataFrame:
    """``(feed, m, d, n)``: claims of service month ``m`` that were first loaded ``d`` months later; earlier ones count as 0."""
    served = claims.where(F.col("service_date").isNotNull()).select("feed", "claim_id", "loaded_at", month_number(F.col("service_date")).alias("m"))
    seen = served.groupBy("feed", "m", "claim_id").agg(F.min("loaded_at").alias("loaded_at"))
    delay = F.greatest(F.lit(0), month_number(utc_date(F.col("loaded_at"))) - F.col("m"))
    return seen.groupBy("feed", "m", delay.alias("d")).agg(F.count(F.lit(1)).alias("n"))


def ratio_or_one(part: Column, whole: Column) -> Column:
    return F.when(whole == 0, F.lit(1.0)).otherwise(F.try_divide(part, whole))


def claims_completion(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and service month: claims arrived, claims expected in the end, and the share that has arrived.

    Claims that arrived after the latest service month play no part. All steps behind the first count work on
    one row per feed, month and delay.
    """
    counts = Scratch(spark, "completion").keep(arrivals(Tables(spark, root).claims), "arrivals")
    latest = F.lit(counts.agg(F.max("m")).first()[0]).cast("int")
    by_delay = Window.partitionBy("feed", "m").orderBy("d")
    delays = counts.select("feed", "m").distinct().withColumn("d", F.explode(F.sequence(F.lit(0), latest - F.col("m"))))
    arrived = (
        delays.join(counts, ["feed", "m", "d"], "left")
        .withColumn("arrived", F.sum(F.coalesce("n", F.lit(0))).over(by_delay))
        .withColumn("following", F.lead("arrived").over(by_delay))
    )
    growth = (
        arrived.where(F.col("following").isNotNull())
        .groupBy("feed", "d")
        .agg(ratio_or_one(F.sum("following"), F.sum("arrived")).alias("growth"))
    )
    later = Window.partitionBy("feed").orderBy(F.desc("d")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_come = growth.select("feed", "d", F.product("growth").over(later).alias("to_come"))
    expected = F.col("arrived") * F.coalesce("to_come", F.lit(1.0))
    return (
        arrived.where((F.col("d") == latest - F.col("m")) & (F.col("arrived") > 0))
        .join(to_come, ["feed", "d"], "left")
        .select("feed", first_day(F.col("m")).alias("service_month"), "arrived", expected.alias("expected"), (F.col("arrived") / expected).alias("completeness"))
    )
