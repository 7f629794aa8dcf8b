"""Runnable queries over a folder of feed tables: each takes (spark, root).

``root`` holds the landed topic tables (pin_topic, geo_topic, user_topic), the
source tables (pin_source, geo_source, user_source) and the recorded stream
messages (stream_records), each as ``<name>.parquet``. Every function reads
whole tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.plans import health, posting, quarantine, reach, reports, search, tags, text_reports
from feedlens.plans.batch import batch_refresh as _batch_refresh
from feedlens.plans.cleaning import clean_geo as _clean_geo
from feedlens.plans.cleaning import clean_pin as _clean_pin
from feedlens.plans.cleaning import clean_user as _clean_user
from feedlens.sources.tables import TOPIC_TABLES, read_table, read_topics
from feedlens.workspace import new_run_folder


def cleaned_feeds(
    spark: SparkSession,
    root: str,
    pin: Sequence[str] | None = None,
    geo: Sequence[str] | None = None,
    user: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Cleaned pin, geo and user rows from the landed topic tables.

    ``pin``, ``geo`` and ``user`` name the clean columns a caller reads (all
    by default); only the JSON fields behind them are parsed.
    """
    topics = read_topics(spark, root)
    return {
        "pin": _clean_pin(topics["pin"], columns=pin),
        "geo": _clean_geo(topics["geo"], columns=geo),
        "user": _clean_user(topics["user"], columns=user),
    }


def clean_pin(spark: SparkSession, root: str) -> DataFrame:
    """Typed pin rows, one per landed pin message."""
    return _clean_pin(read_table(spark, root, TOPIC_TABLES["pin"]))


def clean_geo(spark: SparkSession, root: str) -> DataFrame:
    """Typed geo rows, one per landed geo message."""
    return _clean_geo(read_table(spark, root, TOPIC_TABLES["geo"]))


def clean_user(spark: SparkSession, root: str) -> DataFrame:
    """Typed user rows, one per landed user message."""
    return _clean_user(read_table(spark, root, TOPIC_TABLES["user"]))


def top_category_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country, the most-posted category or categories over joined geo and pin messages, ties kept."""
    f = cleaned_feeds(spark, root, pin=["category"], geo=["country"])
    return reports.top_category_by_country(f["geo"], f["pin"])


def category_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Joined geo x pin rows per UTC posting year (2018 on) and category."""
    f = cleaned_feeds(spark, root, pin=["category"], geo=["timestamp"])
    return reports.category_counts_by_year(f["geo"], f["pin"])


def top_poster_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country, the distinct posters at the country's highest follower count, ties kept."""
    f = cleaned_feeds(spark, root, pin=["poster_name", "follower_count"], geo=["country"])
    return reports.top_poster_by_country(f["geo"], f["pin"])


def top_poster_overall(spark: SparkSession, root: str) -> DataFrame:
    """The single most-followed poster with the country of the post."""
    f = cleaned_feeds(spark, root, pin=["poster_name", "follower_count"], geo=["country"])
    return reports.top_poster_overall(f["geo"], f["pin"])


def top_category_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Per author age band, the most-posted category or categories, ties kept."""
    f = cleaned_feeds(spark, root, pin=["category"], user=["age"])
    return reports.top_category_by_age_group(f["user"], f["pin"])


def median_followers_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Lower median follower count of joined user x pin rows per author age band."""
    f = cleaned_feeds(spark, root, pin=["follower_count"], user=["age"])
    return reports.median_followers_by_age_group(f["user"], f["pin"])


def users_joined_by_year(spark: SparkSession, root: str) -> DataFrame:
    """User messages per UTC joining year, 2015 to 2020."""
    return reports.users_joined_by_year(_clean_user(read_table(spark, root, TOPIC_TABLES["user"]), columns=["date_joined"]))


def median_followers_by_join_year(spark: SparkSession, root: str) -> DataFrame:
    """Lower median follower count of joined rows per author joining year, 2015 to 2020."""
    f = cleaned_feeds(spark, root, pin=["follower_count"], user=["date_joined"])
    return reports.median_followers_by_join_year(f["user"], f["pin"])


def median_followers_by_age_and_join_year(spark: SparkSession, root: str) -> DataFrame:
    """Lower median follower count of joined rows per age band and joining year."""
    f = cleaned_feeds(spark, root, pin=["follower_count"], user=["age", "date_joined"])
    return reports.median_followers_by_age_and_join_year(f["user"], f["pin"])


def unique_category_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct post keys per UTC posting year (2018 on) and category."""
    f = cleaned_feeds(spark, root, pin=["category"], geo=["timestamp"])
    return reports.unique_category_counts_by_year(f["geo"], f["pin"])


def enriched_posts(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct combination of a key's pin, geo and user values."""
    f = cleaned_feeds(spark, root, pin=["poster_name", "follower_count", "category"])
    return reports.enriched_posts(f["pin"], f["geo"], f["user"])


def feed_health(spark: SparkSession, root: str) -> DataFrame:
    """Messages, unparseable values, NULL keys, distinct keys and redeliveries per landed topic."""
    return health.feed_health(read_topics(spark, root))


def unmatched_pin_keys(spark: SparkSession, root: str) -> DataFrame:
    """Pin keys without a geo or a user record, which the joined reports drop."""
    f = cleaned_feeds(spark, root, pin=["ind"], geo=["ind"], user=["ind"])
    return health.unmatched_pin_keys(f["pin"], f["geo"], f["user"])


def record_send_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many keys were received exactly m times, per feed and m."""
    return health.record_send_counts(cleaned_feeds(spark, root, pin=["ind"], geo=["ind"], user=["ind"]))


def topic_partition_skew(spark: SparkSession, root: str) -> DataFrame:
    """Messages, distinct keys and share of the topic per bus partition."""
    return health.topic_partition_skew(read_topics(spark, root))


def label_variants(spark: SparkSession, root: str) -> DataFrame:
    """Category and country spellings that differ only in case or outer spaces."""
    f = cleaned_feeds(spark, root, pin=["category"], geo=["country"])
    return health.label_variants(f["pin"], f["geo"])


def poster_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts, highest follower count and share of all posts per poster name."""
    return health.poster_activity(cleaned_feeds(spark, root, pin=["ind", "poster_name", "follower_count"])["pin"])


def stream_resend_delays(spark: SparkSession, root: str) -> DataFrame:
    """Resent stream records per stream and hours of delay."""
    return health.resend_delays(read_table(spark, root, "stream_resends"), read_table(spark, root, "stream_records"))


def batch_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The daily refresh over all landed topic messages; rows per written table."""
    return _batch_refresh(spark, read_topics(spark, root), new_run_folder(spark, "batch_refresh"))


def related_tags(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of tags used on the same post and how strongly they go together."""
    return tags.related_tags(cleaned_feeds(spark, root, pin=["ind", "tag_list"])["pin"])


def posting_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each poster's bursts of posts without a day's pause."""
    f = cleaned_feeds(spark, root, pin=["poster_name"], geo=["timestamp"])
    return posting.posting_sessions(f["geo"], f["pin"])


def follower_growth(spark: SparkSession, root: str) -> DataFrame:
    """Each post's change in followers since the poster's last post with a known count."""
    f = cleaned_feeds(spark, root, pin=["poster_name", "follower_count"], geo=["timestamp"])
    return posting.follower_growth(f["geo"], f["pin"])


def nearby_posts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of posts made within 25 kilometres of each other."""
    return posting.nearby_posts(cleaned_feeds(spark, root, geo=["coordinates"])["geo"])


def poster_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of posters per month and category, from summaries that two deliveries of messages add up to."""
    path = f"{new_run_folder(spark, 'poster_reach')}/daily"
    topics, deliveries = read_topics(spark, root), []
    for part in (0, 1):
        own = {feed: topics[feed].where(F.col("topic_offset") % 2 == part) for feed in ("geo", "pin")}
        deliveries.append({"geo": _clean_geo(own["geo"], columns=["timestamp"]), "pin": _clean_pin(own["pin"], columns=["poster_name", "category"])})
    reach.add_daily_posters(deliveries[0], None, path)
    reach.add_daily_posters(deliveries[1], deliveries[0], path)
    return reach.poster_reach(spark, path)


def post_search_index(spark: SparkSession, root: str) -> DataFrame:
    """The stored word index over titles, descriptions and tags, with weights for ranking."""
    path = f"{new_run_folder(spark, 'post_search_index')}/index"
    search.write_index(cleaned_feeds(spark, root, pin=list(search.TEXTS))["pin"], path)
    return search.read_index(spark, path)


def quarantine_messages(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages with their reason; accepted ones go, cleaned, to one table per feed."""
    return quarantine.quarantine_messages(spark, read_topics(spark, root), new_run_folder(spark, "quarantine"))


def ordered_reports(spark: SparkSession, root: str) -> DataFrame:
    """The nine reports written as text files in their published order; their rows as text."""
    return text_reports.ordered_reports(spark, read_topics(spark, root), new_run_folder(spark, "text_reports"))
