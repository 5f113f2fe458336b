"""What customers complain about, by the words of their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import or_unknown
from marketlake.functions.text import normal_place
from marketlake.plans.reports import _line_categories
from marketlake.session import materialize

#: Highest score of a bad review.
BAD = 2


def complaint_words(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Every word of a category's bad reviews, with its ``lift`` over all its reviews.

    Words are runs of letters, whatever their case and accents, from a review's
    title and message. A review counts once for each word and for each category
    of its order; without known lines its category is 'unknown'. Reviews without
    words do not count. A word found in bad reviews as often as in all has lift 1.
    """
    text = normal_place(F.concat_ws("\n", "review_comment_title", "review_comment_message"))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"(\p{L}+)"))).alias("words")
    written = reviews.where("review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL")
    spoken = written.select("order_id", (F.col("review_score") <= BAD).alias("bad"), words).where(F.size("words") > 0)
    categories = _line_categories(items, products).select("order_id", "category").distinct()
    told = spoken.join(categories, "order_id", "left").select(or_unknown("category").alias("category"), "bad", "words")
    told = materialize(told, "complaints")

    counts = [F.count_if("bad").alias("bad_reviews"), F.count("*").alias("reviews")]
    totals = told.groupBy("category").agg(*counts).toDF("category", "_all_bad", "_all")
    found = told.select("category", "bad", F.explode("words").alias("word")).groupBy("category", "word").agg(*counts)
    lift = (F.col("bad_reviews") / F.col("_all_bad")) / (F.col("reviews") / F.col("_all"))
    return found.where("bad_reviews > 0").join(totals, "category").select("category", "word", "bad_reviews", "reviews", lift.alias("lift"))
