"""How long food businesses stay open, from registry rows of which most haven't closed yet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicflow.functions import date_prefix
from civicflow.operators.filters import in_category
from civicflow.plans.params import DEFAULT, RunParams
from civicflow.session import read_table

YEAR_DAYS = 365


def survival_by_neighborhood(registry: DataFrame, run_date: date = DEFAULT.run_date, p: RunParams = DEFAULT) -> DataFrame:
    """The Kaplan-Meier estimate of the share of businesses still open after each whole year.

    Businesses that are open count up to their present age, so young ones don't distort the
    estimate. Rows without a valid opening date up to the run date, or with an end date that is
    invalid or before the opening, are left out. ``observed`` is the number of businesses with
    data for so many years, ``closed`` the number of closures up to then.

    Businesses are counted by neighborhood and day of age first, so everything after that
    works on at most one row for each day, however many businesses there are.
    """
    opened, ended, today = date_prefix(F.col("dba_start_date")), date_prefix(F.col("location_end_date")), F.lit(run_date)
    food = in_category(F.col("lic_code_description"), p.food_licence_keyword, F.col("self_reported_naics_code"), p.food_industry_prefix)
    valid = (opened <= today) & (F.col("location_end_date").isNull() | (ended >= opened))
    closed = F.coalesce(ended <= today, F.lit(False))
    days = registry.where(food & valid).select(
        F.col("neighborhoods_analysis_boundaries").alias("neighborhood"), closed.alias("closed"),
        F.datediff(F.when(closed, ended).otherwise(today), opened).alias("age"))
    days = days.groupBy("neighborhood", "age").agg(F.count("*").alias("businesses"), F.count_if("closed").alias("closures"))

    area = Window.partitionBy("neighborhood")
    at_risk = F.sum("businesses").over(area.orderBy(F.col("age").desc()))
    days = days.withColumns({"stay": 1 - F.col("closures") / at_risk, "oldest": F.max("age").over(area)}).where(F.col("oldest") >= YEAR_DAYS)
    years = F.explode(F.sequence(F.lit(1), F.floor(F.col("oldest") / YEAR_DAYS).cast("int")))
    end = F.col("years") * YEAR_DAYS
    return days.withColumn("years", years).groupBy("neighborhood", "years").agg(
        F.sum(F.when(F.col("age") >= end, F.col("businesses")).otherwise(0)).alias("observed"),
        F.sum(F.when(F.col("age") <= end, F.col("closures")).otherwise(0)).alias("closed"),
        F.product(F.when(F.col("age") <= end, F.col("stay")).otherwise(1.0)).alias("survival"))


def food_business_survival(spark: SparkSession, tables: str) -> DataFrame:
    """What share of food businesses is still open one, two and more years after opening."""
    return survival_by_neighborhood(read_table(spark, tables, "business_locations"))
