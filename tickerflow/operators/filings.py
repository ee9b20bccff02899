"""Filing job: feed entries -> first-seen target-form filings -> insider trades or clean text.

Form 4 filings take the structured route (an ownership XML block); every other polled
form takes the text route (header fields and the cleaned primary document).  Filings
that yield no record are kept apart with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.html import finish_text, strip_markup_loosely, strip_tags, unescape_entities
from tickerflow.functions.values import evaluate_once, strict_decimal, utc_day
from tickerflow.functions.xml import is_one_document, without_prefixes
from tickerflow.operators.incremental import first_seen
from tickerflow.session import small_text_batches
from tickerflow.sources.submissions import (company_name, distinct_submissions, header_cik, header_ticker,
                                            primary_document, strip_space, submission_link_of, xml_block)

# Forms watched on the feed, in the order they are polled within one cycle; the order
# breaks ties between filings first listed by the same poll time.
TARGET_FORMS = ["4", "8-K", "6-K", "13D", "13G", "S-1", "S-3", "424B5", "F-3"]
INSIDER_FORM = "4"
MAX_TEXT_CHARS = 30000

RECORD_COLUMNS = ["raw_link", "filing_title", "form_type", "first_poll_ts", "ticker", "transaction_date",
                  "shares_traded", "transaction_type", "raw_text"]

FORM4_SCHEMA = (
    "issuer struct<issuerTradingSymbol: array<string>, issuerCik: array<string>>, "
    "reportingOwner array<struct<reportingOwnerId: array<struct<rptOwnerCik: array<string>>>>>, "
    "nonDerivativeTable struct<nonDerivativeTransaction: array<struct<"
    "transactionDate: struct<value: array<string>>, "
    "transactionAmounts: struct<transactionShares: struct<value: array<string>>, "
    "transactionAcquiredDisposedCode: struct<value: array<string>>>>>>, "
    "_corrupt_record string")
_XML_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false",
                "columnNameOfCorruptRecord": "_corrupt_record"}
# The document element must be ownershipDocument (after an optional declaration,
# processing instructions, comments and whitespace).
_OWNERSHIP_ROOT = r"(?s)\A(?:<\?.*?\?>|<!--.*?-->|\s++)*+<ownershipDocument[\s>/]"


def form_test(entries: DataFrame, exact: bool = False) -> DataFrame:
    """Entries whose title names the polled form.

    By default the title must contain '<form> -' (so '424B4 -' passes a poll of form 4
    while '4/A -' does not).  ``exact=True`` compares the last word before the first
    ' - ' instead.
    """
    marker = F.concat(F.col("poll_form"), F.lit(" -"))
    if exact:
        head = F.substring_index(F.col("title"), " - ", 1)
        cond = F.col("title").contains(" - ") & (F.element_at(F.split(head, " "), -1) == F.col("poll_form"))
    else:
        cond = F.col("title").contains(marker)
    return entries.where(cond)


def form_rank(form) -> F.Column:
    pos = F.array_position(F.array(*[F.lit(f) for f in TARGET_FORMS]), form)
    return F.when(pos > 0, pos).otherwise(F.lit(len(TARGET_FORMS) + 1))


def first_seen_filings(matching: DataFrame) -> DataFrame:
    """One row per link: its first sighting by (poll time, form order, position)."""
    ranked = matching.withColumn("_rank", form_rank(F.col("poll_form")))
    first = first_seen(ranked, "link", [F.col("poll_ts"), F.col("_rank"), F.col("pos")])
    return first.select(F.col("link").alias("raw_link"), F.col("title").alias("filing_title"), "poll_form",
                        F.col("poll_ts").alias("first_poll_ts"), "pos")


def attach_submissions(filings: DataFrame, submissions: DataFrame) -> DataFrame:
    """Left-join each filing to its submission file; ``content`` is null when none exists.

    Submissions are first cut to the links the filings ask for (a semi-join on the link
    alone, so only that small key set may be broadcast, and only when adaptive execution
    measures it under the broadcast limit).  The bodies that remain are de-duplicated
    and joined by link with a sort-merge join: they are shuffled at most once, keyed by
    link, and never broadcast, since their size grows with the data.
    """
    keyed = filings.withColumn("submission_link", submission_link_of(F.col("raw_link")))
    wanted = keyed.select("submission_link")
    subs = distinct_submissions(submissions.join(wanted, "submission_link", "left_semi"))
    return keyed.join(subs.hint("merge"), "submission_link", "left")


def _first_value(node) -> F.Column:
    return F.get(node["value"], 0)


TX_FIELD_NAMES = ["transaction_date", "shares_traded", "transaction_type"]


def _transaction_fields(tx) -> list[F.Column]:
    """Date ('UNKNOWN' when absent), shares (strict decimal) and direction of a transaction."""
    code = _first_value(tx["transactionAmounts"]["transactionAcquiredDisposedCode"])
    shares = strict_decimal(_first_value(tx["transactionAmounts"]["transactionShares"]))
    return [F.coalesce(_first_value(tx["transactionDate"]), F.lit("UNKNOWN")),
            shares,
            F.when(code == "A", "Buy").when(code == "D", "Sell").otherwise("Other")]


def parse_ownership(df: DataFrame) -> DataFrame:
    """Add ``_block`` (the XML block), ``_own`` (parsed document) and ``_txs`` (its
    non-derivative transactions, null when the document is not usable)."""
    is_form4 = F.col("poll_form") == INSIDER_FORM
    block = F.when(is_form4, without_prefixes(xml_block(F.col("content"))))
    # Another root than the ownership document is left to the check for transactions.
    whole = ~F.col("_block").rlike(_OWNERSHIP_ROOT) | is_one_document(F.col("_block"), "ownershipDocument")
    parsed = F.when(whole, F.from_xml(F.col("_block"), FORM4_SCHEMA, _XML_OPTIONS))
    with_block = evaluate_once(df, _block=block)
    return (evaluate_once(with_block, _own=F.when(F.col("_block").isNotNull(), parsed))
            .withColumn("_xml_ok", F.col("_own").isNotNull() & F.col("_own._corrupt_record").isNull())
            .withColumn("_txs", F.when(F.col("_xml_ok") & F.col("_block").rlike(_OWNERSHIP_ROOT),
                                       F.col("_own.nonDerivativeTable.nonDerivativeTransaction"))))


def rejection_reason() -> F.Column:
    is_form4 = F.col("poll_form") == INSIDER_FORM
    return (F.when(F.col("content").isNull(), "no_submission")
            .when(is_form4 & F.col("_block").isNull(), "no_xml")
            .when(is_form4 & ~F.col("_xml_ok"), "bad_xml")
            .when(is_form4 & (F.coalesce(F.size("_txs"), F.lit(0)) <= 0), "no_transaction"))


def clean_text_columns(df: DataFrame) -> DataFrame:
    """Add ``_doc`` (first document), ``company_name``, ``_full_text`` and ``raw_text``.

    Each step is its own column, so that it is evaluated once.  Python steps that follow, such as a
    user's report writer, get the texts in small batches.
    """
    small_text_batches(df.sparkSession)
    is_text = F.col("content").isNotNull() & (F.col("poll_form") != INSIDER_FORM)
    with_doc = (df.withColumn("_doc", F.when(is_text, primary_document(F.col("content"))))
                .withColumn("_stripped", F.when(F.col("_doc.has_document"), strip_tags(F.col("_doc.body"))))
                .withColumn("_decoded", unescape_entities(F.col("_stripped"))))
    full = F.when(F.col("_doc.has_document"), finish_text(F.col("_decoded"))).when(
        is_text, strip_markup_loosely(F.col("content")))
    return (with_doc.withColumn("_full_text", full)
            .withColumn("raw_text", F.substring(F.col("_full_text"), 1, MAX_TEXT_CHARS)))


def resolve_filings(filings: DataFrame, submissions: DataFrame) -> DataFrame:
    """Every first-seen filing with its record fields and a rejection ``reason``.

    ``reason`` is null for accepted filings.  Record columns follow the route: insider
    fields for form 4, ``raw_text`` for the other forms, nulls for the other shape.
    Also carries ``company_name``, ``has_document``, ``doc_type``, ``body``, ``full_text``
    (before the cut) and ``text_chars`` (its length) for the text jobs, and ``cik``, the
    issuer's registration number without leading zeros.
    """
    joined = attach_submissions(filings, submissions)
    parsed = clean_text_columns(parse_ownership(joined))
    is_form4 = F.col("poll_form") == INSIDER_FORM
    is_text = ~is_form4 & F.col("content").isNotNull()
    tx0 = F.get(F.col("_txs"), 0)
    tx_fields = _transaction_fields(tx0)
    form4_ticker = F.coalesce(F.get(F.col("_own.issuer.issuerTradingSymbol"), 0), F.lit("UNKNOWN"))
    reason = rejection_reason()
    accepted4 = is_form4 & reason.isNull()
    return parsed.select(
        "raw_link", "filing_title", "poll_form", "first_poll_ts", "pos",
        reason.alias("reason"),
        F.col("poll_form").alias("form_type"),
        F.when(accepted4, form4_ticker).when(is_text, header_ticker(F.col("content"))).alias("ticker"),
        *[F.when(accepted4, c).alias(n) for c, n in zip(tx_fields, TX_FIELD_NAMES)],
        F.when(is_text, F.col("raw_text")).alias("raw_text"),
        F.when(is_text, company_name(F.col("content"))).alias("company_name"),
        F.when(is_text, F.col("_doc.has_document")).alias("has_document"),
        F.col("_doc.doc_type").alias("doc_type"),
        F.col("_doc.body").alias("body"),
        F.when(is_text, F.col("_full_text")).alias("full_text"),
        F.when(is_text, F.char_length("_full_text")).alias("text_chars"),
        registration_number(F.when(accepted4, strip_space(F.get(F.col("_own.issuer.issuerCik"), 0)))
                            .when(is_text, header_cik(F.col("content")))).alias("cik"),
    )


def registration_number(digits) -> F.Column:
    """ASCII digits without leading zeros; null for anything else and for zero."""
    return F.when(digits.rlike(r"\A0*+[1-9][0-9]*+\z"), F.ltrim(digits, F.lit("0")))


def records_of(resolved: DataFrame) -> DataFrame:
    """Accepted filings in the record shape."""
    return resolved.where(F.col("reason").isNull()).select(*RECORD_COLUMNS)


def rejected_of(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("reason").isNotNull()).select("raw_link", "poll_form", "reason")


def owner_ids(document) -> F.Column:
    """The distinct numbers of a filing's reporting owners, trimmed, without empty ones."""
    ids = F.flatten(F.flatten(F.transform(document["reportingOwner"],
                                          lambda o: F.transform(o["reportingOwnerId"], lambda i: i["rptOwnerCik"]))))
    return F.array_distinct(F.filter(F.transform(ids, strip_space), lambda i: i != ""))


def all_transactions(filings: DataFrame, submissions: DataFrame) -> DataFrame:
    """Every non-derivative transaction of each accepted form 4 filing, in document order, with the owners' numbers."""
    form4 = filings.where(F.col("poll_form") == INSIDER_FORM)
    parsed = parse_ownership(attach_submissions(form4, submissions))
    ok = parsed.where(rejection_reason().isNull())
    ticker = F.coalesce(F.get(F.col("_own.issuer.issuerTradingSymbol"), 0), F.lit("UNKNOWN"))
    exploded = ok.select("raw_link", ticker.alias("ticker"), owner_ids(F.col("_own")).alias("owner_ids"),
                         F.posexplode("_txs").alias("tx_index", "tx"))
    return exploded.select("raw_link", F.col("tx_index").cast("int").alias("tx_index"), "ticker",
                           *[c.alias(n) for c, n in zip(_transaction_fields(F.col("tx")), TX_FIELD_NAMES)], "owner_ids")


def with_filing_day(records: DataFrame) -> DataFrame:
    return records.withColumn("filing_day", utc_day(F.col("first_poll_ts")))


def ingest_counts(snapshots: DataFrame, matching: DataFrame, first: DataFrame) -> DataFrame:
    """Per (poll_ts, poll_form) with a snapshot: entries passing the form test over all
    snapshot rows, and links first seen there."""
    polls = snapshots.select("poll_ts", "poll_form").distinct()
    n_matching = matching.groupBy("poll_ts", "poll_form").agg(F.count(F.lit(1)).alias("n_matching"))
    n_new = (first.groupBy(F.col("first_poll_ts").alias("poll_ts"), "poll_form")
             .agg(F.count(F.lit(1)).alias("n_new")))
    return (polls.join(n_matching, ["poll_ts", "poll_form"], "left")
            .join(n_new, ["poll_ts", "poll_form"], "left")
            .select("poll_ts", "poll_form", F.coalesce("n_matching", F.lit(0)).alias("n_matching"),
                    F.coalesce("n_new", F.lit(0)).alias("n_new")))


def relistings(matching: DataFrame, min_gap_hours: int = 24) -> DataFrame:
    """Links listed again more than ``min_gap_hours`` after their first sighting."""
    ranked = matching.withColumn("_rank", form_rank(F.col("poll_form")))
    first = F.min_by(F.struct("poll_ts", "title"), F.struct("poll_ts", "_rank", "pos"))
    agg = (ranked.groupBy("link")
           .agg(first.alias("f"), F.max("poll_ts").alias("last_poll_ts"), F.count(F.lit(1)).alias("n_sightings"),
                F.min("title").alias("_tmin"), F.max("title").alias("_tmax")))
    return (agg.where(F.col("last_poll_ts") > F.col("f.poll_ts") + F.expr(f"INTERVAL {int(min_gap_hours)} HOURS"))
            .select(F.col("link").alias("raw_link"), F.col("f.poll_ts").alias("first_poll_ts"), "last_poll_ts",
                    "n_sightings", (F.col("_tmin") != F.col("_tmax")).alias("title_changed")))


def term_counts(text: F.Column, terms: Sequence[str]) -> F.Column:
    """Array of (term, n): non-overlapping, case-insensitive literal occurrences of each term."""
    return F.array(*[F.struct(F.lit(t).alias("term"),
                              F.regexp_count(text, F.lit("(?iu)" + _quote(t))).cast("bigint").alias("n"))
                     for t in terms])


def term_matches(texts: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Non-overlapping, case-insensitive literal occurrences of each term per filing."""
    counts = term_counts(F.col("raw_text"), terms)
    return (texts.select("raw_link", "ticker", "form_type", F.explode(counts).alias("m"))
            .where(F.col("m.n") > 0)
            .select("raw_link", F.col("m.term").alias("term"), "ticker", "form_type",
                    F.col("m.n").alias("n_matches")))


def _quote(term: str) -> str:
    return r"\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E"
