"""Reference SQL (DuckDB dialect) stating what each batch query returns.

Each ``<query>.sql`` file beside this module computes one query over the landed
topic tables, registered as views named pin_topic, geo_topic and user_topic.
The cleaning statements (clean_pin, clean_geo, clean_user), the placeholder
list and the age bands are shared views; :func:`reference_sql` prefixes them
as common table expressions so that every query's text is self-contained.
These statements are the independent statement of the results that the tests
compare the Spark plans with. Statements over other tables (pin_source,
geo_source, user_source) name them directly.
"""

from __future__ import annotations

import re
from importlib import resources

# Shared views, in dependency order.
SHARED_VIEWS = ("placeholders", "clean_pin", "clean_geo", "clean_user", "age_bands")

QUERIES = (
    "clean_pin",
    "clean_geo",
    "clean_user",
    "top_category_by_country",
    "category_counts_by_year",
    "top_poster_by_country",
    "top_poster_overall",
    "top_category_by_age_group",
    "median_followers_by_age_group",
    "users_joined_by_year",
    "median_followers_by_join_year",
    "median_followers_by_age_and_join_year",
    "unique_category_counts_by_year",
    "enriched_posts",
    "feed_health",
    "unmatched_pin_keys",
    "record_send_counts",
    "topic_partition_skew",
    "label_variants",
    "poster_activity",
    "related_tags",
    "posting_sessions",
    "follower_growth",
)


def sql_text(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()


def reference_sql(name: str) -> str:
    """Self-contained DuckDB statement of query ``name``."""
    if name not in QUERIES:
        raise KeyError(name)
    body = sql_text(name)
    needed = set()
    texts = [body]
    while texts:
        text = texts.pop()
        for view in SHARED_VIEWS:
            if view != name and view not in needed and re.search(rf"\b{view}\b", text):
                needed.add(view)
                texts.append(sql_text(view))
    views = [view for view in SHARED_VIEWS if view in needed]
    ctes = [f"{view} AS (\n{sql_text(view)}\n)" for view in views]
    match = re.match(r"(?is)^(\s*--[^\n]*\n)*\s*WITH\s+", body)
    if match:
        ctes.append(body[match.end():])
        return "WITH " + ",\n".join(ctes)
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + "\n" + body
