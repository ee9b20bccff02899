"""Atom feed snapshots of new filings: parsing into entries.

Each snapshot body is one Atom document.  ``from_xml`` parses it in the JVM with a
minimal schema: the first title and the first link of every entry.  Repeated elements
are declared as arrays so the first one can be taken.  Malformed bodies come back with a
corrupt-record marker and give no entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.values import evaluate_once
from tickerflow.functions.xml import is_one_document, without_root_prefix

FEED_SCHEMA = ("entry array<struct<title: array<string>, link: array<struct<_href: string>>>>, "
               "_corrupt_record string")
XML_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false",
               "columnNameOfCorruptRecord": "_corrupt_record"}


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add ``usable`` (well-formed body) and ``entries`` (array, empty when unusable)."""
    doc = F.when(is_one_document(F.col("body"), "feed"),
                 F.from_xml(without_root_prefix(F.col("body"), "feed"), FEED_SCHEMA, XML_OPTIONS))
    return (evaluate_once(snapshots, _doc=doc)
            .withColumn("usable", F.col("_doc").isNotNull() & F.col("_doc._corrupt_record").isNull())
            .withColumn("entries", F.when(F.col("usable"), F.coalesce(F.col("_doc.entry"), F.array())))
            .drop("_doc"))


def _title(e: Column) -> Column:
    return F.get(e["title"], 0)


def _first_link(e: Column) -> Column:
    return F.get(e["link"], 0)


def entry_dropped(e: Column) -> Column:
    """An entry without a title element, with an empty title, or without a link element."""
    t = _title(e)
    return t.isNull() | (t == "") | _first_link(e).isNull()


def entry_without_href(e: Column) -> Column:
    return ~entry_dropped(e) & _first_link(e)["_href"].isNull()


def feed_entries(snapshots: DataFrame) -> DataFrame:
    """One row per kept entry: poll time, polled form, position among all entries, title, link.

    Positions count dropped entries too.  Repeated snapshot rows give their entries again.
    """
    # Unusable snapshots have null entries, which posexplode turns into no rows; no
    # separate filter is needed (one would parse every body a second time).
    exploded = parse_snapshots(snapshots).select("poll_ts", "poll_form", F.posexplode("entries").alias("pos", "e"))
    return (exploded.where(~entry_dropped(F.col("e")))
            .select("poll_ts", "poll_form", F.col("pos").cast("int").alias("pos"),
                    _title(F.col("e")).alias("title"),
                    F.coalesce(_first_link(F.col("e"))["_href"], F.lit("")).alias("link")))
