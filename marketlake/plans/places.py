"""One standard name for every spelling of a city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.text import normal_place, tidy_place
from marketlake.operators.quality import union_all

WHITE = " \t\n\r\x0b\x0c"


def city_name_directory(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Every stored spelling of a city per state, with the name to use for it.

    Spellings that differ only in case, accents or white space are one city.
    Its name is the tidy form (composed, lower case, single spaces) that most
    rows have; a tie goes to the greatest by bytes.
    """
    stored = union_all([
        rows.select(F.upper(F.btrim(f"{of}state", F.lit(WHITE))).alias("state"), F.col(f"{of}city").alias("spelling"))
        for of, rows in (("customer_", customers), ("seller_", sellers), ("", geolocation))
    ])
    # Text is normalised once for each spelling, not for each row.
    spellings = stored.groupBy("state", "spelling").agg(F.count("*").alias("rows")).withColumn("_tidy", tidy_place("spelling"))
    spellings = spellings.withColumn("_city", normal_place("_tidy"))
    votes = F.sum("rows").over(Window.partitionBy("state", "_city", "_tidy"))
    best = F.max(F.struct("_votes", "_tidy")).over(Window.partitionBy("state", "_city"))
    return spellings.withColumn("_votes", votes).select("state", "spelling", best["_tidy"].alias("city"), "rows")
