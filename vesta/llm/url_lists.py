"""Temporal URL filter: every capture is judged by the block list as it stood when the page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vesta.llm.shared import written


def host_of(url: Column) -> Column:
    """Lower-case host of an absolute URL, without user, port and final dot; empty if there is none."""
    return F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+?)\.?(?::\d*)?(?:[/?#]|$)", 1)


def validity_intervals(events: DataFrame) -> DataFrame:
    """Turn dated list entries into intervals.

    ``events`` has domain, at, listed (true when the entry is added, false when it is
    removed) and category. A listing holds from its date until the next entry of its
    domain and category, or until a removal without a category, which ends all of the
    domain's. At one date a listing wins over a removal. Entries without a domain or
    date are left out.
    """
    one_each = (events.where("domain IS NOT NULL AND at IS NOT NULL")
                .select(F.lower("domain").alias("domain"), "at", "listed", "category").distinct())
    # Removals come first at each date, so that what follows a listing and ends it is later.
    same_category = Window.partitionBy("domain", "category").orderBy("at", "listed")
    later = Window.partitionBy("domain").orderBy(F.desc("at"), F.desc("listed")).rowsBetween(Window.unboundedPreceding, -1)
    all_removed = F.min(F.when(~F.col("listed") & F.col("category").isNull(), F.col("at"))).over(later)
    return (one_each.withColumn("until", F.least(F.lead("at").over(same_category), all_removed)).where("listed")
            .select("domain", F.col("at").alias("since"), "until", "category"))


def filter_captures(captures: DataFrame, events: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """Judge each capture against the entries active at its fetch time, for its host and all parent domains.

    Returns the id, url, fetch time, blocked, and the matched domain, its category
    and listing date; of several matches the longest domain counts, then the last
    category in the alphabet. Captures without
    a host or time are not blocked. Captures that repeat id, url and time come out once.
    """
    intervals = written(validity_intervals(events), "list-intervals")
    rows = captures.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(time_col).alias("fetched_at"))
    labels = F.split(host_of(F.col("url")), r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    active = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    matched = rows.withColumn("domain", F.explode(parents)).join(
        intervals.withColumnRenamed("domain", "listed_domain"), (F.col("domain") == F.col("listed_domain")) & active, "left")
    match = F.when(F.col("listed_domain").isNotNull(), F.struct(F.length("domain").alias("size"), "domain", "category", "since"))
    return (matched.groupBy("page_id", "url", "fetched_at").agg(F.max(match).alias("match"))
            .select("page_id", "url", "fetched_at", F.col("match").isNotNull().alias("blocked"),
                    "match.domain", "match.category", "match.since"))
