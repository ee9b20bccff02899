"""Gaps between polls of a feed, in which items may have come and gone unseen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def coverage_gaps(items: DataFrame) -> DataFrame:
    """One row per poll with items: how many the poll before also listed.

    ``items`` are (feed, poll_ts, item) rows; repeats count once.  A poll that shares no
    item with the one before is a gap.  Each item is carried to the feed's next poll and
    matched there by an equi-join, so no two polls are compared item by item.
    """
    listed = items.distinct()
    order = Window.partitionBy("feed").orderBy("poll_ts")  # one narrow row per poll
    polls = (listed.groupBy("feed", "poll_ts").agg(F.count("*").alias("n_items"))
             .withColumn("prev_poll_ts", F.lag("poll_ts").over(order))
             .withColumn("next_poll_ts", F.lead("poll_ts").over(order)))
    carried = (listed.join(polls.select("feed", "poll_ts", "next_poll_ts"), ["feed", "poll_ts"])
               .select("feed", F.col("next_poll_ts").alias("poll_ts"), "item"))
    shared = (listed.join(carried, ["feed", "poll_ts", "item"]).groupBy("feed", "poll_ts")
              .agg(F.count("*").alias("n_shared")))
    n_shared = F.coalesce("n_shared", F.lit(0))
    return (polls.join(shared, ["feed", "poll_ts"], "left")
            .select("feed", "poll_ts", "prev_poll_ts", "n_items", n_shared.alias("n_shared"),
                    (F.col("prev_poll_ts").isNotNull() & (n_shared == 0)).alias("gap")))
