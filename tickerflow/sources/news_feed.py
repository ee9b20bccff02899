"""News feed snapshots: one JSON document ``{"stories": [...]}`` per poll.

Bodies are parsed into Spark's VARIANT type, which keeps JSON value types: a story's
``time`` counts only when it is a JSON integer, and a numeric ``id`` becomes its digits.
Story fields are then read with the explicit schema below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.values import evaluate_once

# Explicit schema of a story element: field -> Spark type it is read as.
STORY_SCHEMA = {"id": "string", "title": "string", "url": "string", "time": "bigint", "tags": "array<string>"}


def _field(story: Column, name: str) -> Column:
    return F.try_variant_get(story, f"$.{name}", STORY_SCHEMA[name])


def story_time(story: Column) -> Column:
    """``time`` when it is a JSON integer that fits 64 bits, else null."""
    raw = F.variant_get(story, "$.time", "variant")
    return F.when(F.schema_of_variant(raw) == "BIGINT", _field(story, "time"))


def parse_news_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add ``status`` ('ok', 'null_body', 'bad_json' or 'no_stories') and ``stories``
    (array of variants; null unless ok).  A JSON null ``stories`` counts as absent.

    A repeated key in a JSON object is valid and the last one counts.  Spark refuses it
    unless the session says otherwise, so this sets the session's option.
    """
    snapshots.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first JSON value, so the body is also read inside an array
    # and as a member: only a body that is exactly one value fits both places.
    body = F.col("body")
    inside = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    doc = F.when(inside.isNotNull(), F.try_parse_json(F.concat(F.lit('{"d":'), body, F.lit("}"))))
    stories = F.try_variant_get(F.col("_doc"), "$.d.stories", "array<variant>")
    status = (F.when(F.col("body").isNull(), "null_body").when(F.col("_doc").isNull(), "bad_json")
              .when(F.col("stories").isNull(), "no_stories").otherwise("ok"))
    return (evaluate_once(snapshots, _doc=doc)
            .withColumn("stories", stories)
            .withColumn("status", status)
            .drop("_doc"))


def story_elements(parsed: DataFrame) -> DataFrame:
    """One row per story element of usable snapshots, with its position and raw fields.

    ``story_id`` is null when the id is absent, JSON null or not readable as text.
    """
    exploded = parsed.where(F.col("status") == "ok").select(
        "poll_ts", F.posexplode("stories").alias("pos", "s"))
    s = F.col("s")
    return exploded.select("poll_ts", F.col("pos").cast("int").alias("pos"),
                           _field(s, "id").alias("story_id"), _field(s, "title").alias("title"),
                           _field(s, "url").alias("url"), story_time(s).alias("time"),
                           _field(s, "tags").alias("tags"))


def has_id(col: Column) -> Column:
    return col.isNotNull() & (col != "")


def news_stories(snapshots: DataFrame) -> DataFrame:
    """Kept story elements (those with a non-empty id) of every snapshot row."""
    elems = story_elements(parse_news_snapshots(snapshots))
    return elems.where(has_id(F.col("story_id"))).select("poll_ts", "pos", "story_id", "title", "url", "time", "tags")


def rejected_stories(snapshots: DataFrame) -> DataFrame:
    """Unusable snapshots (pos null) and story elements without an id, with the reason."""
    parsed = parse_news_snapshots(snapshots)
    bad_snapshots = parsed.where(F.col("status") != "ok").select(
        "poll_ts", F.lit(None).cast("int").alias("pos"), F.col("status").alias("reason"))
    no_id = (story_elements(parsed).where(~has_id(F.col("story_id")))
             .select("poll_ts", "pos", F.lit("no_id").alias("reason")))
    return bad_snapshots.unionByName(no_id)
