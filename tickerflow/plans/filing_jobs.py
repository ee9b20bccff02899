"""Filing jobs over the landed feed snapshots and submission files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.values import strict_date, utc_day
from tickerflow.operators import filings as ops
from tickerflow.operators.incremental import append_new, exclude_seen
from tickerflow.plans.staging import stage, write_partitioned
from tickerflow.session import fresh_path
from tickerflow.sources.filing_feed import entry_dropped, entry_without_href, feed_entries as parse_feed_entries
from tickerflow.sources.filing_feed import parse_snapshots
from tickerflow.sources.raw_files import (read_snapshot_files, read_submission_files, write_snapshot_files,
                                          write_submission_files)
from tickerflow.sources.tables import read_table

RISK_TERMS = ["material weakness", "going concern", "impairment", "litigation", "convertible notes"]


def feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry of every well-formed feed snapshot, with poll time, form and position."""
    return parse_feed_entries(read_table(spark, data_dir, "filing_feed"))


def matching_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.form_test(feed_entries(spark, data_dir))


def first_seen_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.first_seen_filings(matching_entries(spark, data_dir))


def resolved_filings(spark: SparkSession, data_dir: str, forms: Sequence[str] | None = None) -> DataFrame:
    """All first-seen filings with record fields and rejection reasons.

    ``forms`` keeps only filings first seen on those polled forms.  The filter is applied
    right after the first-sighting step, before any submission is joined or parsed.
    """
    first = first_seen_filings(spark, data_dir)
    if forms is not None:
        first = first.where(F.col("poll_form").isin(list(forms)))
    return ops.resolve_filings(first, read_table(spark, data_dir, "submissions"))


def filing_records_view(spark: SparkSession, data_dir: str, forms: Sequence[str] | None = None) -> DataFrame:
    """Accepted filings in the record shape, without writing anything."""
    return ops.records_of(resolved_filings(spark, data_dir, forms))


def filing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole filing job.

    Writes the records partitioned by first-sighting day, the rejected filings with their
    reasons and the per-poll ingest counts, then returns the stored records.
    """
    out = fresh_path(spark, "filing_records")
    snapshots = read_table(spark, data_dir, "filing_feed")
    matching = ops.form_test(parse_feed_entries(snapshots))
    first = ops.first_seen_filings(matching)
    resolved = ops.resolve_filings(first, read_table(spark, data_dir, "submissions"))
    resolved = stage(spark, resolved.select(*ops.RECORD_COLUMNS, "poll_form", "reason"), "filing_outcomes")
    write_partitioned(ops.with_filing_day(ops.records_of(resolved)), f"{out}/records", "filing_day")
    ops.rejected_of(resolved).write.parquet(f"{out}/rejected")
    ops.ingest_counts(snapshots, matching, first).write.parquet(f"{out}/ingest_counts")
    stored = spark.read.schema(_records_schema()).parquet(f"{out}/records")
    return stored.select(*ops.RECORD_COLUMNS)


def _records_schema() -> str:
    return ("raw_link string, filing_title string, form_type string, first_poll_ts timestamp, ticker string, "
            "transaction_date string, shares_traded double, transaction_type string, raw_text string, "
            "filing_day date")


def insider_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """One structured insider trade per accepted first-seen form 4 filing."""
    first = first_seen_filings(spark, data_dir).where(F.col("poll_form") == ops.INSIDER_FORM)
    resolved = ops.resolve_filings(first, read_table(spark, data_dir, "submissions"))
    return (resolved.where(F.col("reason").isNull())
            .select("raw_link", "filing_title", "ticker", "form_type", "transaction_date", "shares_traded",
                    "transaction_type"))


def insider_transactions_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-derivative transaction of each accepted form 4 filing."""
    return transactions_with_owners(spark, data_dir).drop("owner_ids")


def transactions_with_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.all_transactions(first_seen_filings(spark, data_dir), read_table(spark, data_dir, "submissions"))


def text_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    first = first_seen_filings(spark, data_dir).where(F.col("poll_form") != ops.INSIDER_FORM)
    return ops.resolve_filings(first, read_table(spark, data_dir, "submissions")).where(F.col("reason").isNull())


def filing_header_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company name and trading symbol from the header of each text-form submission."""
    from tickerflow.sources.submissions import company_name, header_ticker
    first = first_seen_filings(spark, data_dir).where(F.col("poll_form") != ops.INSIDER_FORM)
    joined = ops.attach_submissions(first, read_table(spark, data_dir, "submissions"))
    return (joined.where(F.col("content").isNotNull())
            .select("raw_link", company_name(F.col("content")).alias("company_name"),
                    header_ticker(F.col("content")).alias("ticker")))


def primary_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared type and raw body of the first document of each text-form submission."""
    from tickerflow.sources.submissions import primary_document
    first = first_seen_filings(spark, data_dir).where(F.col("poll_form") != ops.INSIDER_FORM)
    joined = ops.attach_submissions(first, read_table(spark, data_dir, "submissions"))
    return (joined.where(F.col("content").isNotNull())
            .select("raw_link", primary_document(F.col("content")).alias("d"))
            .select("raw_link", "d.has_document", "d.doc_type", "d.body"))


def filing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readable text (at most 30,000 characters) of each text-form filing."""
    return text_filings(spark, data_dir).select("raw_link", "filing_title", "form_type", "ticker", "raw_text")


def filing_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text form: filings cleaned, empty ones, cut ones and the length spread."""
    texts = text_filings(spark, data_dir).withColumn("_len", F.char_length("raw_text"))
    return (texts.groupBy("form_type")
            .agg(F.count(F.lit(1)).alias("n_filings"),
                 F.count(F.when(F.col("raw_text") == "", 1)).alias("n_empty"),
                 F.count(F.when((F.col("_len") == ops.MAX_TEXT_CHARS) & (F.col("text_chars") > ops.MAX_TEXT_CHARS), 1))
                 .alias("n_truncated"),
                 F.avg("_len").alias("mean_chars"), F.max("_len").cast("bigint").alias("max_chars")))


def filing_term_matches(spark: SparkSession, data_dir: str, terms: Sequence[str] = tuple(RISK_TERMS)) -> DataFrame:
    """Text filings mentioning risk terms, with a count per term."""
    return ops.term_matches(text_filings(spark, data_dir), list(terms))


def rejected_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen filings that give no record, with the reason."""
    return ops.rejected_of(resolved_filings(spark, data_dir))


def unseen_filing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen target-form entries whose link no earlier run has handled."""
    first = first_seen_filings(spark, data_dir)
    return exclude_seen(first, read_table(spark, data_dir, "seen_keys"), "raw_link").select(
        "raw_link", "filing_title", "poll_form", "first_poll_ts", "pos")


def filing_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll and form: entries passing the form test, and links first seen there."""
    snapshots = read_table(spark, data_dir, "filing_feed")
    matching = ops.form_test(parse_feed_entries(snapshots))
    return ops.ingest_counts(snapshots, matching, ops.first_seen_filings(matching))


def feed_snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per polled form and UTC day: snapshots, unusable ones, entries and dropped entries."""
    parsed = parse_snapshots(read_table(spark, data_dir, "filing_feed"))
    entries = F.coalesce(F.col("entries"), F.array())
    per_row = parsed.select(
        "poll_form", utc_day(F.col("poll_ts")).alias("day"), "usable",
        F.size(entries).alias("n_e"),
        F.size(F.filter(entries, entry_dropped)).alias("n_d"),
        F.size(F.filter(entries, entry_without_href)).alias("n_h"))
    return (per_row.groupBy("poll_form", "day")
            .agg(F.count(F.lit(1)).alias("n_snapshots"), F.count(F.when(~F.col("usable"), 1)).alias("n_bad"),
                 F.sum("n_e").cast("bigint").alias("n_entries"), F.sum("n_d").cast("bigint").alias("n_dropped"),
                 F.sum("n_h").cast("bigint").alias("n_no_href")))


def filing_relistings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings listed again more than a day after their first sighting."""
    return ops.relistings(matching_entries(spark, data_dir))


def submission_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog of landed submission files: copies, size, shape and document count.

    Measures are computed per row before grouping, so the shuffle carries numbers, not
    the file bodies.
    """
    subs = read_table(spark, data_dir, "submissions")
    c = F.col("content")
    kind = (F.when(c.isNull(), "empty").when(c.contains("<XML>"), "xml")
            .when(c.rlike("(?i)<DOCUMENT>"), "document").otherwise("other"))
    per_row = subs.select("submission_link", F.char_length(c).cast("bigint").alias("n_chars"), kind.alias("kind"),
                          F.regexp_count(c, F.lit("(?i)<DOCUMENT>")).cast("bigint").alias("n_documents"))
    return (per_row.groupBy("submission_link")
            .agg(F.count(F.lit(1)).alias("n_copies"), F.max("n_chars").alias("n_chars"),
                 F.max_by("kind", "n_chars").alias("kind"), F.max("n_documents").alias("n_documents"))
            .select("submission_link", "n_copies", "n_chars",
                    F.coalesce("kind", F.lit("empty")).alias("kind"),
                    F.coalesce("n_documents", F.lit(0).cast("bigint")).alias("n_documents")))


def form_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filing records per form and UTC day of first sighting."""
    recs = ops.with_filing_day(filing_records_view(spark, data_dir))
    return (recs.groupBy("filing_day", "form_type")
            .agg(F.count(F.lit(1)).alias("n_filings"),
                 F.count(F.when(F.col("ticker") == "UNKNOWN", 1)).alias("n_unknown_ticker")))


def insider_filing_delay(spark: SparkSession, data_dir: str, late_after_days: int = 2) -> DataFrame:
    """Days from each insider transaction to the first sighting of its filing."""
    recs = filing_records_view(spark, data_dir, [ops.INSIDER_FORM])
    tx_day = strict_date(F.col("transaction_date"))
    filing_day = utc_day(F.col("first_poll_ts"))
    out = recs.select("raw_link", "ticker", tx_day.alias("tx_day"), filing_day.alias("filing_day"))
    return (out.where(F.col("tx_day").isNotNull())
            .withColumn("delay_days", F.datediff("filing_day", "tx_day"))
            .withColumn("late", F.col("delay_days") > late_after_days))


def latest_insider_filings(spark: SparkSession, data_dir: str, limit: int = 200) -> DataFrame:
    """The most recently first-seen form 4 records (a top-k report)."""
    from pyspark.sql.window import Window
    recs = filing_records_view(spark, data_dir, [ops.INSIDER_FORM])
    top = recs.orderBy(F.desc("first_poll_ts"), F.asc("raw_link")).limit(limit)
    w = Window.orderBy(F.desc("first_poll_ts"), F.asc("raw_link"))
    return top.select(F.row_number().over(w).alias("rank"), "raw_link", "first_poll_ts", "ticker",
                      "transaction_date", "shares_traded", "transaction_type")


def filing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idempotent append of filing records into a table keyed by raw_link.

    The batch is loaded twice into an empty table partitioned by filing day; the second
    load adds nothing.  Returns the table content.
    """
    table = fresh_path(spark, "filing_load")
    batch = ops.with_filing_day(filing_records_view(spark, data_dir)).select(
        "raw_link", "filing_day", "filing_title", "form_type", "ticker", "transaction_date", "shares_traded",
        "transaction_type", "raw_text")
    staged = fresh_path(spark, "filing_load_batch")
    batch.write.parquet(staged)
    stored_batch = spark.read.schema(batch.schema).parquet(staged)
    append_new(spark, stored_batch, table, ["raw_link"], "filing_day")
    append_new(spark, stored_batch, table, ["raw_link"], "filing_day")
    return spark.read.schema(batch.schema).parquet(table).select(*batch.columns)


def filings_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filing records, built from raw text files: snapshots and submissions are landed as such files first."""
    folder = fresh_path(spark, "filing_files")
    write_snapshot_files(read_table(spark, data_dir, "filing_feed"), f"{folder}/snapshots")
    write_submission_files(read_table(spark, data_dir, "submissions"), f"{folder}/submissions")
    entries = parse_feed_entries(read_snapshot_files(spark, f"{folder}/snapshots"))
    first = ops.first_seen_filings(ops.form_test(entries))
    return ops.records_of(ops.resolve_filings(first, read_submission_files(spark, f"{folder}/submissions")))
