"""Signals that combine filings, short volume, insider trades and news per ticker.

Time-bounded matches (a filing and the trading days before it, spikes and the trades or
stories before them) are equi-joins on (ticker, day): the side with the bounded window
is expanded into its few candidate days first.  That keeps the join exact, avoids range
and cross joins, and spreads a heavily traded ticker over many join keys instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerflow.functions.values import norm_ticker, strict_date, utc_day, utc_day_of_epoch_ms
from tickerflow.operators.short_volume import exact, spikes_as_known

SHELF_FORMS = ["S-1", "S-3", "F-3"]
TAKEDOWN_FORM = "424B5"
NO_KEY = ["UNKNOWN", ""]


def _days_back(day: str, first: int, last: int) -> F.Column:
    """Array of the dates ``day - last`` .. ``day - first``."""
    return F.sequence(F.date_sub(F.col(day), last), F.date_sub(F.col(day), first))


def _days_forward(day: str, first: int, last: int) -> F.Column:
    return F.sequence(F.date_add(F.col(day), first), F.date_add(F.col(day), last))


def file_name_day(day: str) -> F.Column:
    """A date as the daily files are named after it."""
    return F.date_format(day, "yyyyMMdd")


def keyed_filings(records: DataFrame) -> DataFrame:
    """Filing records with a usable join key ``ticker`` and their ``filing_day``."""
    return (records.withColumn("ticker", norm_ticker(F.col("ticker")))
            .where(~F.col("ticker").isin(NO_KEY))
            .withColumn("filing_day", utc_day(F.col("first_poll_ts"))))


def with_short_volume(filings: DataFrame, days: DataFrame, tolerance_days: int = 7,
                      only_known: bool = False) -> DataFrame:
    """Each keyed filing with the ticker's latest trading day strictly before the filing
    day and at most ``tolerance_days`` before it (left as-of join; no look-ahead).

    Every filing is expanded into its candidate days, left-joined to the volume on
    (ticker, day) and folded back per filing, so the filings are read once and a filing
    with no volume in the window keeps its row with nulls.  ``only_known`` leaves out
    volume whose file came on the filing day or later.
    """
    cand = filings.select("raw_link", "form_type", "ticker", "filing_day",
                          F.explode(_days_back("filing_day", 1, tolerance_days)).alias("trade_day"))
    vol = days.select("ticker", "trade_day", F.struct("trade_day", "short_volume", "darkpool_volume",
                                                      "dp_percentage").alias("v"),
                      *(["file_date"] if only_known else []))
    joined = cand.join(vol, ["ticker", "trade_day"], "left")
    if only_known:
        joined = joined.withColumn("v", F.when(F.col("file_date") < file_name_day("filing_day"), F.col("v")))
    best = (joined
            .groupBy("raw_link", "form_type", "ticker", "filing_day")
            .agg(F.max_by(F.col("v"), F.col("v.trade_day")).alias("m")))
    return best.select("raw_link", "form_type", "ticker", "filing_day", F.col("m.trade_day").alias("trade_day"),
                       F.col("m.short_volume").alias("short_volume"),
                       F.col("m.darkpool_volume").alias("darkpool_volume"),
                       F.col("m.dp_percentage").alias("dp_percentage"),
                       F.datediff("filing_day", F.col("m.trade_day")).alias("days_before"))


def shelf_offerings(filings: DataFrame) -> DataFrame:
    """Each 424B5 with the ticker's latest shelf registration filed on an earlier day.

    Both sides are first reduced to one row per (ticker, day), so the per-ticker window
    holds at most two rows per calendar day however many filings a ticker has.
    """
    takedowns = filings.where(F.col("form_type") == TAKEDOWN_FORM)
    shelves = (filings.where(F.col("form_type").isin(SHELF_FORMS))
               .groupBy("ticker", F.col("filing_day").alias("day"))
               .agg(F.min_by(F.struct("raw_link", "form_type"), F.col("raw_link")).alias("shelf"))
               .select("ticker", "day", F.lit(1).alias("kind"),
                       F.struct(F.col("shelf.raw_link").alias("link"), F.col("shelf.form_type").alias("form"),
                                F.col("day").alias("day")).alias("shelf")))
    asks = (takedowns.select("ticker", F.col("filing_day").alias("day")).distinct()
            .select("ticker", "day", F.lit(0).alias("kind"), F.lit(None).cast(shelves.schema["shelf"].dataType).alias("shelf")))
    w = Window.partitionBy("ticker").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, -1)
    latest = (asks.unionByName(shelves)
              .withColumn("prior", F.last("shelf", ignorenulls=True).over(w))
              .where(F.col("kind") == 0)
              .select("ticker", F.col("day").alias("filing_day"), "prior"))
    return (takedowns.join(latest, ["ticker", "filing_day"], "left")
            .select("raw_link", "ticker", "filing_day", F.col("prior.link").alias("shelf_link"),
                    F.col("prior.form").alias("shelf_form"), F.col("prior.day").alias("shelf_day"),
                    F.datediff("filing_day", F.col("prior.day")).alias("days_between")))


def keyed_trades(trades: DataFrame) -> DataFrame:
    """Insider trades with a usable ticker key and a strict ``tx_day``."""
    return (trades.withColumn("ticker", norm_ticker(F.col("ticker")))
            .where(~F.col("ticker").isin(NO_KEY))
            .withColumn("tx_day", strict_date(F.col("transaction_date")))
            .where(F.col("tx_day").isNotNull()))


def net_flow(trades: DataFrame) -> DataFrame:
    """Shares bought, sold and net per ticker and transaction day, with a running net."""
    shares = F.col("shares_traded")
    daily = (keyed_trades(trades).groupBy("ticker", "tx_day")
             .agg(F.count(F.lit(1)).alias("n_filings"),
                  F.coalesce(F.sum(F.when(F.col("transaction_type") == "Buy", shares)), F.lit(0.0)).alias("bought"),
                  F.coalesce(F.sum(F.when(F.col("transaction_type") == "Sell", shares)), F.lit(0.0)).alias("sold"))
             .withColumn("net", F.col("bought") - F.col("sold")))
    w = Window.partitionBy("ticker").orderBy("tx_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_net", F.sum("net").over(w)).select(
        "ticker", "tx_day", "n_filings", "bought", "sold", "net", "running_net")


def trailing_net(filings: DataFrame, flow: DataFrame, days: int = 30) -> DataFrame:
    """Sum of daily insider net shares over [filing_day - days, filing_day - 1]."""
    cand = filings.select("raw_link", "ticker", F.explode(_days_back("filing_day", 1, days)).alias("tx_day"))
    return (cand.join(flow.select("ticker", "tx_day", "net"), ["ticker", "tx_day"])
            .groupBy("raw_link").agg(F.sum("net").alias("insider_net_30d")))


def risk_flags(context: DataFrame, spikes: DataFrame, shelves: DataFrame, trailing: DataFrame,
               spike_key: Sequence[str] = ("ticker", "trade_day")) -> DataFrame:
    """One row per filing with short-volume context and the three flags."""
    spike_keys = spikes.select(*spike_key, F.lit(True).alias("_spike"))
    shelf_keys = shelves.where(F.col("shelf_link").isNotNull()).select("raw_link", F.lit(True).alias("_shelf"))
    joined = (context.join(spike_keys, list(spike_key), "left")
              .join(shelf_keys, "raw_link", "left")
              .join(trailing, "raw_link", "left"))
    short_spike = F.col("trade_day").isNotNull() & F.coalesce(F.col("_spike"), F.lit(False))
    shelf_use = (F.col("form_type") == TAKEDOWN_FORM) & F.coalesce(F.col("_shelf"), F.lit(False))
    net = F.coalesce(F.col("insider_net_30d"), F.lit(0.0))
    out = joined.select("raw_link", "form_type", "ticker", "filing_day", "trade_day", "dp_percentage",
                        short_spike.alias("short_spike"), shelf_use.alias("shelf_use"),
                        net.alias("insider_net_30d"), (net < 0).alias("net_selling"))
    n_flags = sum(F.col(c).cast("int") for c in ["short_spike", "shelf_use", "net_selling"])
    return out.withColumn("n_flags", n_flags.cast("int"))


def trades_before_spikes(spikes: DataFrame, trades: DataFrame, days: int = 10) -> DataFrame:
    """Insider trades dated 1 to ``days`` days before a spike of the same ticker."""
    cand = keyed_trades(trades).select("ticker", "raw_link", "tx_day", "transaction_type", "shares_traded",
                                       F.explode(_days_forward("tx_day", 1, days)).alias("trade_day"))
    return (cand.join(spikes.select("ticker", "trade_day"), ["ticker", "trade_day"])
            .select("ticker", "trade_day", "raw_link", "tx_day", "transaction_type", "shares_traded"))


def dated_stories(records: DataFrame) -> DataFrame:
    """News records with a positive publication time, their UTC day and distinct tickers."""
    return (records.where(F.col("published_at") > 0)
            .withColumn("pub_day", utc_day_of_epoch_ms(F.col("published_at")))
            .withColumn("tickers", F.filter(F.array_distinct("all_tickers"), lambda t: t != "")))


def news_before(spikes: DataFrame, records: DataFrame, days: int = 3) -> DataFrame:
    """Stories naming a spike's ticker published 1 to ``days`` days before the spike."""
    st = dated_stories(records)
    cand = st.select("story_id", "title", "pub_day", F.explode("tickers").alias("ticker")).select(
        "*", F.explode(_days_forward("pub_day", 1, days)).alias("trade_day"))
    return (cand.join(spikes.select("ticker", "trade_day"), ["ticker", "trade_day"])
            .select("ticker", "trade_day", "story_id", "pub_day",
                    F.datediff("trade_day", "pub_day").alias("days_before"), "title"))


def news_context(filings: DataFrame, records: DataFrame, days: int = 1) -> DataFrame:
    """Per keyed filing, the stories naming its ticker published within ``days`` days.

    Stories are first gathered into one id list per (ticker, publication day); each
    filing is expanded into its ``2 * days + 1`` candidate days, left-joined to those
    lists and folded back.  The join therefore carries a few rows per filing whatever
    the number of stories, so a heavily covered ticker does not multiply its filings by
    its stories in the shuffle.  Each filing keeps exactly one row, with an empty list
    when nothing matches.
    """
    st = dated_stories(records)
    per_day = (st.select("story_id", "pub_day", F.explode("tickers").alias("ticker"))
               .groupBy("ticker", F.col("pub_day").alias("day"))
               .agg(F.collect_list("story_id").alias("ids")))
    cand = filings.select("raw_link", "ticker", "filing_day",
                          F.explode(F.sequence(F.date_sub("filing_day", days), F.date_add("filing_day", days)))
                          .alias("day"))
    none = F.array().cast("array<string>")
    ids = (cand.join(per_day, ["ticker", "day"], "left")
           .groupBy("raw_link", "ticker", "filing_day")
           .agg(F.sort_array(F.flatten(F.collect_list(F.coalesce("ids", none)))).alias("story_ids")))
    return ids.select("raw_link", "ticker", "filing_day", F.size("story_ids").cast("bigint").alias("n_stories"),
                      "story_ids")


def activity_summary(records: DataFrame, flow: DataFrame, news: DataFrame, load: DataFrame,
                     spikes: DataFrame) -> DataFrame:
    """Per ticker key across every source, built as one union and one aggregation."""
    zero = F.lit(0).cast("bigint")
    zd = F.lit(0.0)
    nul = F.lit(None).cast("decimal(28,0)")

    def part(df, n_filings=zero, n_form4=zero, net=zd, n_stories=zero, s_short=nul, s_total=nul, n_spikes=zero):
        return df.select(F.col("ticker"), n_filings.alias("n_filings"), n_form4.alias("n_form4"), net.alias("net"),
                         n_stories.alias("n_stories"), s_short.alias("s_short"), s_total.alias("s_total"),
                         n_spikes.alias("n_spikes"))

    one = F.lit(1).cast("bigint")
    rec = records.withColumn("ticker", norm_ticker(F.col("ticker")))
    parts = [
        part(rec, n_filings=one, n_form4=F.when(F.col("form_type") == "4", one).otherwise(zero)),
        part(flow, net=F.col("net")),
        part(news.select(F.explode(F.array_distinct(F.transform("all_tickers", norm_ticker))).alias("ticker")),
             n_stories=one),
        part(load.withColumn("ticker", norm_ticker(F.col("ticker"))), s_short=exact("short_volume"),
             s_total=exact("darkpool_volume")),
        part(spikes, n_spikes=one),
    ]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    total = F.sum("s_total")
    return (allp.where(~F.col("ticker").isin("UNKNOWN", "MARKET", ""))
            .groupBy("ticker")
            .agg(F.sum("n_filings").alias("n_filings"), F.sum("n_form4").alias("n_form4"),
                 F.sum("net").alias("insider_net"), F.sum("n_stories").alias("n_stories"),
                 F.when(total != 0, F.sum("s_short").cast("double") / total.cast("double")).alias("pooled_share"),
                 F.sum("n_spikes").alias("n_spikes")))


def top_net_sellers(flow: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` tickers with the most negative total insider net shares (a top-k report)."""
    totals = (flow.groupBy("ticker").agg(F.sum("net").alias("total_net"), F.count(F.lit(1)).alias("n_days"))
              .where(F.col("total_net") < 0))
    top = totals.orderBy(F.asc("total_net"), F.asc("ticker")).limit(n)
    w = Window.orderBy(F.asc("total_net"), F.asc("ticker"))
    return top.select(F.row_number().over(w).alias("rank"), "ticker", "total_net", "n_days")


def pending(records: DataFrame, reports: DataFrame, locales=("ko", "ja")) -> DataFrame:
    """(text filing, locale) pairs that have no report yet."""
    texts = records.where(F.col("form_type") != "4")
    wanted = texts.select("raw_link", F.explode(F.array(*[F.lit(x) for x in locales])).alias("locale"),
                          "form_type", "ticker")
    done = (reports.where(F.col("locale").isNotNull())
            .select("raw_link", F.lower(F.regexp_replace("locale", r"\A\s+|\s+\z", "")).alias("locale")))
    return wanted.join(done, ["raw_link", "locale"], "left_anti")


def share_around_filings(filings: DataFrame, days: DataFrame, reach: int = 10) -> DataFrame:
    """Pooled short share per form and trading-day offset from the filing.

    Offset 0 is the ticker's first volume row on or after the filing day, -1 the last one
    before it; days without a row don't count.  Filings are first counted per ticker, day
    and form.  One window per ticker, of at most two rows a day, numbers the volume rows
    and finds each filing day's place among them; the offsets are then an equi-join on
    (ticker, number).
    """
    events = filings.groupBy("ticker", F.col("filing_day").alias("day"), "form_type").agg(F.count("*").alias("n"))
    none = F.lit(None).cast("bigint")
    both = (events.select("ticker", "day").distinct()
            .select("ticker", "day", F.lit(0).alias("is_volume"), none.alias("short"), none.alias("total"))
            .unionByName(days.select("ticker", F.col("trade_day").alias("day"), F.lit(1).alias("is_volume"),
                                     F.col("short_volume").alias("short"), F.col("darkpool_volume").alias("total"))))
    before = Window.partitionBy("ticker").orderBy("day", "is_volume").rowsBetween(Window.unboundedPreceding, -1)
    numbered = both.withColumn("number", F.coalesce(F.sum("is_volume").over(before), F.lit(0)))
    volume = numbered.where("is_volume = 1").select("ticker", "number", "short", "total")
    offsets = F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("day_offset")
    asked = (events.join(numbered.where("is_volume = 0").select("ticker", "day", "number"), ["ticker", "day"])
             .select("ticker", "form_type", "n", "number", offsets)
             .withColumn("number", F.col("number") + F.col("day_offset")))
    times_n = lambda c: F.sum((F.col(c).cast("decimal(19,0)") * F.col("n").cast("decimal(18,0)")).cast("decimal(38,0)"))
    return (asked.join(volume, ["ticker", "number"]).groupBy("form_type", "day_offset")
            .agg(F.sum("n").alias("n_filings"), times_n("short").alias("_short"), times_n("total").alias("_total"))
            .select("form_type", "day_offset", "n_filings",
                    F.when(F.col("_total") != 0, F.col("_short").cast("double") / F.col("_total").cast("double"))
                    .alias("pooled_share")))


def selling_clusters(transactions: DataFrame, gap_days: int = 7, min_insiders: int = 2) -> DataFrame:
    """Periods in which at least ``min_insiders`` different insiders of a ticker sold shares.

    ``transactions`` carry ``owner_ids``, the numbers of the reporting owners.  A sale day
    more than ``gap_days`` after the one before starts a new period.  Sales are reduced
    to one row per ticker and day before the periods are cut, so a busy ticker's window
    holds at most one row a day, and insiders are counted by a grouping of their own.
    """
    sales = keyed_trades(transactions.where(F.col("transaction_type") == "Sell"))
    days = (sales.groupBy("ticker", "tx_day")
            .agg(F.count("*").alias("n_sales"), F.sum("shares_traded").alias("shares_sold")))
    by_day = Window.partitionBy("ticker").orderBy("tx_day")
    previous = F.lag("tx_day").over(by_day)
    starts = F.when(previous.isNull() | (F.datediff("tx_day", previous) > gap_days), F.col("tx_day"))
    days = (days.withColumn("_start", starts)
            .withColumn("first_day", F.last("_start", ignorenulls=True).over(by_day)))
    periods = (days.groupBy("ticker", "first_day")
               .agg(F.max("tx_day").alias("last_day"), F.sum("n_sales").alias("n_sales"),
                    F.sum("shares_sold").alias("shares_sold")))
    insiders = (sales.select("ticker", "tx_day", F.explode("owner_ids").alias("owner")).distinct()
                .join(days.select("ticker", "tx_day", "first_day"), ["ticker", "tx_day"])
                .select("ticker", "first_day", "owner").distinct()
                .groupBy("ticker", "first_day").agg(F.count("*").alias("n_insiders"))
                .where(F.col("n_insiders") >= min_insiders))
    return periods.join(insiders, ["ticker", "first_day"]).select(
        "ticker", "first_day", "last_day", "n_insiders", "n_sales", "shares_sold")


def context_as_known(filings: DataFrame, days: DataFrame) -> DataFrame:
    """The short-volume context of ``filings`` by the daily files dated before each filing day."""
    new = keyed_filings(filings)
    asked = new.select("ticker").distinct()
    return with_short_volume(new, days.join(asked, "ticker", "left_semi"), only_known=True)


def risk_as_known(filings: DataFrame, records: DataFrame, days: DataFrame, context: DataFrame | None = None) -> DataFrame:
    """Risk rows of ``filings`` by what had landed when each was first seen.

    Counted are the ``records`` first seen by then and the daily files dated before the
    filing day.  Both conditions look at the data's own times, so it makes no difference
    what else is in the tables already.

    ``context`` is ``context_as_known(filings, days)``.  It has one narrow row per filing and
    several parts read it, so a caller with long histories stores it and passes it in.
    """
    if context is None:
        context = context_as_known(filings, days)
    known_before = file_name_day("filing_day").alias("known_before")
    asked = (context.where(F.col("trade_day").isNotNull())
             .select("ticker", "trade_day", known_before, "short_volume", "darkpool_volume").distinct())
    spikes = (context.select("raw_link", "ticker", "trade_day", known_before)
              .join(spikes_as_known(asked, days), ["ticker", "trade_day", "known_before"]).select("raw_link"))
    known = keyed_filings(records).join(context.select("ticker").distinct(), "ticker", "left_semi")
    # A shelf counts from the day after it was filed, so it was known by then.
    forms = ["raw_link", "form_type", "ticker", "filing_day"]
    shelves = shelf_offerings(context.where(F.col("form_type") == TAKEDOWN_FORM).select(*forms)
                              .unionByName(known.where(F.col("form_type").isin(SHELF_FORMS)).select(*forms)))
    new = keyed_filings(filings)
    shares = lambda kind: F.sum(F.when(F.col("transaction_type") == kind, F.col("shares_traded")).otherwise(0.0))
    flow = (keyed_trades(known.where(F.col("form_type") == "4"))
            .groupBy("ticker", "tx_day", F.col("first_poll_ts").alias("known_at"))
            .agg(shares("Buy").alias("bought"), shares("Sell").alias("sold")))
    moments = new.select("ticker", "first_poll_ts", "filing_day").distinct()
    trailing = (moments.withColumn("tx_day", F.explode(_days_back("filing_day", 1, 30)))
                .join(flow, ["ticker", "tx_day"]).where(F.col("known_at") <= F.col("first_poll_ts"))
                .groupBy("ticker", "first_poll_ts", "tx_day")
                .agg((F.sum("bought") - F.sum("sold")).alias("net"))
                .groupBy("ticker", "first_poll_ts").agg(F.sum("net").alias("insider_net_30d")))
    by_link = new.select("raw_link", "ticker", "first_poll_ts").join(trailing, ["ticker", "first_poll_ts"])
    return risk_flags(context, spikes, shelves, by_link.select("raw_link", "insider_net_30d"), spike_key=["raw_link"])
