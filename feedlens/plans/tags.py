"""Tags that are used together, as a basis for suggesting tags and posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def post_tags(pin: DataFrame) -> DataFrame:
    """Distinct (ind, tag): every tag that any message of a post gives it, without outer spaces."""
    tags = pin.where(F.col("ind").isNotNull()).select("ind", F.explode(F.split("tag_list", ",")).alias("tag"))
    return tags.select("ind", F.trim("tag").alias("tag")).where(F.col("tag") != "").distinct()


def related_tags(pin: DataFrame) -> DataFrame:
    """Pairs of tags on the same post, the posts that have both, and their share of the posts with either.

    Pairs are built within one post's own tags and counted before they are shuffled,
    so a tag that most posts use costs one row per tag it meets.
    """
    tags = post_tags(pin)
    posts = tags.groupBy("tag").agg(F.count("*").alias("posts"))
    sets = tags.groupBy("ind").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    firsts = sets.select("tags", F.posexplode("tags").alias("place", "tag_a"))
    pairs = firsts.select("tag_a", F.explode(F.expr("slice(tags, place + 2, size(tags))")).alias("tag_b"))
    together = pairs.groupBy("tag_a", "tag_b").agg(F.count("*").alias("posts_together"))
    for side in ("a", "b"):
        together = together.join(posts.toDF(f"tag_{side}", f"posts_{side}"), f"tag_{side}")
    either = F.col("posts_a") + F.col("posts_b") - F.col("posts_together")
    return together.select("tag_a", "tag_b", "posts_together", (F.col("posts_together") / either).alias("similarity"))
