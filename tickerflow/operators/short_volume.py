"""Daily short-sale volume: typed rows, first-arrival load, batches and per-ticker series.

Record fields keep the names of the delivered messages: ``darkpool_volume`` is the file's
TotalVolume and ``dp_percentage`` is short / total * 100.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerflow.functions.values import norm_ticker, round2, strict_bigint, strict_date
from tickerflow.sources.short_volume_files import MIN_FIELDS, split_fields, split_lines

DAILY_COLUMNS = ["file_date", "line_no", "trading_date", "ticker", "short_volume",
                 "darkpool_volume", "dp_percentage"]
LOAD_COLUMNS = ["trading_date", "ticker", "trade_day", "short_volume", "darkpool_volume",
                "dp_percentage", "file_date"]
RECORD_FIELDS = ["trading_date", "ticker", "darkpool_volume", "short_volume", "dp_percentage"]


def select_files(lines: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Lines of the files named by ``dates`` (YYYYMMDD); unknown dates select nothing.

    The filter is on the file-date column, so it reaches the scan and prunes partitions.
    """
    return lines.where(F.col("file_date").isin(list(dates)))


def _is_record() -> F.Column:
    return ~F.col("is_header") & (F.size("fields") >= MIN_FIELDS)


def _record_columns() -> list[F.Column]:
    f0 = F.col("fields")[0]
    trading_date = F.concat_ws("-", F.substring(f0, 1, 4), F.substring(f0, 5, 2), F.substring(f0, 7, 1 << 30))
    short = strict_bigint(F.col("fields")[2])
    total = strict_bigint(F.col("fields")[4])
    pct = F.when(total > 0, round2(short / total * F.lit(100.0))).otherwise(F.lit(0.0))
    return [trading_date.alias("trading_date"), F.col("fields")[1].alias("ticker"),
            short.alias("short_volume"), total.alias("darkpool_volume"), pct.alias("dp_percentage")]


def daily_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of every non-header line with at least five fields; repeats kept."""
    return (split_lines(lines).where(_is_record())
            .select("file_date", "line_no", *_record_columns()))


def rows_without_headers(lines: DataFrame) -> DataFrame:
    """Typed rows of ``(file_date, line)`` rows from which the header lines are gone already."""
    return split_fields(lines).where(F.size("fields") >= MIN_FIELDS).select("file_date", *_record_columns())


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines with fewer than five fields, with reason 'blank' or 'too_few_fields'."""
    return (split_lines(lines)
            .where(~F.col("is_header") & (F.size("fields") < MIN_FIELDS))
            .select("file_date", "line_no", "line",
                    F.when(F.col("clean_line") == "", "blank").otherwise("too_few_fields").alias("reason")))


def file_counts(lines: DataFrame) -> DataFrame:
    """Per file: all lines, typed rows produced and lines dropped (header excluded)."""
    rec = _is_record()
    return (split_lines(lines).groupBy("file_date")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count(F.when(rec, 1)).alias("n_records"),
                 F.count(F.when(~F.col("is_header") & ~rec, 1)).alias("n_dropped")))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines that occur more than once in the same file."""
    return (split_lines(lines).where(~F.col("is_header"))
            .groupBy("file_date", F.col("clean_line").alias("line"))
            .agg(F.count(F.lit(1)).alias("n_copies"), F.min("line_no").alias("first_line_no"))
            .where(F.col("n_copies") > 1))


def daily_batches(lines: DataFrame) -> DataFrame:
    """One row per landed file: its date and all its records in a sorted array.

    Header-only files give an empty array.  The array is built by one aggregation whose
    partial step runs before the shuffle; a day's batch is bounded by the lines of its file.
    """
    record = F.struct(*[c.alias(n) for c, n in zip(_record_columns(), ["trading_date", "ticker", "short_volume", "darkpool_volume", "dp_percentage"])])
    ordered = F.struct(*[record[n].alias(n) for n in RECORD_FIELDS])
    return (split_lines(lines)
            .groupBy(F.col("file_date").alias("date"))
            .agg(F.sort_array(F.collect_list(F.when(_is_record(), ordered))).alias("records"))
            .select("date", F.size("records").alias("n_records"), "records"))


def first_arrivals(daily: DataFrame) -> DataFrame:
    """One row per (trading_date, ticker): the row of the earliest file, then line.

    Late correction lines for an earlier day therefore never replace the first value.
    Keeps ``line_no`` for later tie-breaks.
    """
    order = F.struct("file_date", "line_no")
    best = F.min_by(F.struct("file_date", "line_no", "short_volume", "darkpool_volume", "dp_percentage"), order)
    return (daily.groupBy("trading_date", "ticker").agg(best.alias("r"))
            .select("trading_date", "ticker", strict_date(F.col("trading_date")).alias("trade_day"),
                    "r.short_volume", "r.darkpool_volume", "r.dp_percentage", "r.file_date", "r.line_no"))


def load_rows(daily: DataFrame) -> DataFrame:
    """The stored short-volume table: first arrival per (trading_date, ticker)."""
    return first_arrivals(daily).select(*LOAD_COLUMNS)


def ticker_days(rows: DataFrame) -> DataFrame:
    """One row per (normalised ticker, trade day) for per-ticker series.

    ``rows`` are typed rows (or first arrivals).  Rows without a valid trade day are left
    out; among rows equal in trimmed, upper-cased ticker and trade day the earliest
    (file_date, line_no) wins.  That is also the first arrival of its raw key, so one
    aggregation over the typed rows gives the same result as deduplicating twice.  Each
    ticker then has at most one row per calendar day, which bounds every per-ticker
    window by the days covered.
    """
    if "trade_day" not in rows.columns:
        rows = rows.withColumn("trade_day", strict_date(F.col("trading_date")))
    best = F.min_by(F.struct("short_volume", "darkpool_volume", "dp_percentage", "file_date"),
                    F.struct("file_date", "line_no"))
    return (rows.where(F.col("trade_day").isNotNull())
            .groupBy(norm_ticker(F.col("ticker")).alias("ticker"), "trade_day")
            .agg(best.alias("r"))
            .select("ticker", "trade_day", "r.short_volume", "r.darkpool_volume", "r.dp_percentage", "r.file_date"))


def exact(column: str) -> Column:
    """A volume as a decimal, so that sums of 64-bit volumes cannot overflow."""
    return F.col(column).cast("decimal(28,0)")


def exact_product(volume: Column, times: int, total: Column) -> Column:
    """``volume * times * total`` in a form that compares exactly: the multiples of 10^17 and the rest.

    The product of a volume and a sum of volumes can have more digits than a decimal holds.
    """
    unit = F.lit(10**17).cast("decimal(18,0)")
    whole = "decimal(38,0)"
    low = (total % unit).cast("decimal(17,0)")
    high = ((total - total % unit) / unit).cast("decimal(15,0)")
    scaled = (volume.cast("decimal(19,0)") * F.lit(times)).cast("decimal(21,0)")
    product = (scaled * low).cast(whole)
    carry = ((product - product % unit) / unit).cast(whole)
    return F.struct((scaled * high + carry).cast(whole).alias("high"), (product % unit).cast(whole).alias("low"))


def short_spikes(days: DataFrame, lookback: int = 20, min_days: int = 5, factor: float = 1.5,
                 every_day: bool = False) -> DataFrame:
    """Days whose short share is at least ``factor`` times the pooled share of the
    ticker's preceding ``lookback`` rows.

    The comparison day_short * window_total * den >= window_short * day_total * num is
    done on exact decimals, so no floating-point rounding decides a borderline day.

    ``every_day`` gives all rows and columns of ``days`` instead, with ``is_spike`` added.
    """
    w = Window.partitionBy("ticker").orderBy("trade_day").rowsBetween(-lookback, -1)
    s_sum = F.sum(exact("short_volume")).over(w)
    t_sum = F.sum(exact("darkpool_volume")).over(w)
    n = F.count(F.lit(1)).over(w)
    sums = {"w_short": s_sum, "w_total": t_sum, "window_rows": n.cast("int")}
    windows = days.withColumns(sums)
    if every_day:
        return windows.withColumn("is_spike", F.coalesce(_is_spike(min_days, factor), F.lit(False))).drop(*sums)
    return spikes_of(windows, min_days, factor).select(
        "ticker", "trade_day", "short_volume", "darkpool_volume", "day_share", "base_share",
        (F.col("day_share") / F.col("base_share")).alias("ratio"), "window_rows")


def _is_spike(min_days: int, factor: float) -> Column:
    """Whether a row's share is at least ``factor`` times that of its ``w_short`` and ``w_total``."""
    frac = Fraction(str(factor))
    lhs = exact_product(F.col("short_volume"), frac.denominator, F.col("w_total"))
    rhs = exact_product(F.col("darkpool_volume"), frac.numerator, F.col("w_short"))
    return ((F.col("window_rows") >= min_days) & (F.col("w_short") > 0) & (F.col("w_total") > 0)
            & (F.col("darkpool_volume") > 0) & (F.col("short_volume") > 0) & (lhs >= rhs))


def spikes_of(windows: DataFrame, min_days: int = 5, factor: float = 1.5) -> DataFrame:
    """The rows whose share is at least ``factor`` times that of ``w_short`` and ``w_total``, with both shares."""
    base = F.col("w_short").cast("double") / F.col("w_total").cast("double")
    day = F.col("short_volume") / F.col("darkpool_volume")
    return windows.where(_is_spike(min_days, factor)).withColumn("day_share", day).withColumn("base_share", base)


def spikes_as_known(asked: DataFrame, days: DataFrame, lookback: int = 20) -> DataFrame:
    """The ``asked`` (ticker, trade_day, known_before) rows that are spikes by the files dated before ``known_before``.

    ``asked`` also carries that day's ``short_volume`` and ``darkpool_volume``.  Late corrections
    can add rows to a ticker's past, so each question has its own window.  A ticker's days
    are gathered into one array, which holds at most a row for each day.
    """
    row = F.struct("trade_day", "file_date", exact("short_volume").alias("s"), exact("darkpool_volume").alias("t"))
    series = (days.join(asked.select("ticker").distinct(), "ticker", "left_semi")
              .groupBy("ticker").agg(F.sort_array(F.collect_list(row)).alias("rows")))
    known = F.filter("rows", lambda r: (r["trade_day"] < F.col("trade_day")) & (r["file_date"] < F.col("known_before")))
    total = lambda field: F.aggregate("window", F.lit(0).cast("decimal(38,0)"),
                                      lambda a, r: (a + r[field]).cast("decimal(38,0)"))
    windows = (asked.join(series, "ticker").withColumn("known", known)
               .withColumn("window", F.slice("known", F.greatest(F.size("known") - (lookback - 1), F.lit(1)), lookback))
               .select("ticker", "trade_day", "known_before", "short_volume", "darkpool_volume",
                       total("s").alias("w_short"), total("t").alias("w_total"), F.size("window").alias("window_rows")))
    return spikes_of(windows).select("ticker", "trade_day", "known_before")


def moving_share(days: DataFrame, rows: int = 20, keep: Sequence[str] = ()) -> DataFrame:
    """Pooled short share over each row and up to ``rows - 1`` preceding rows of its ticker.

    ``keep`` names further columns of ``days`` to pass on.
    """
    w = Window.partitionBy("ticker").orderBy("trade_day").rowsBetween(-(rows - 1), 0)
    total = F.sum(exact("darkpool_volume")).over(w)
    short = F.sum(exact("short_volume")).over(w)
    return days.select("ticker", "trade_day", *keep, F.count(F.lit(1)).over(w).cast("int").alias("window_rows"),
                       F.when(total != 0, short.cast("double") / total.cast("double")).alias("pooled_share"))


def top_short_share(load: DataFrame, n: int = 10) -> DataFrame:
    """Per trading date, the ``n`` tickers with the highest short share; ties by ticker."""
    w = Window.partitionBy("trading_date").orderBy(F.desc("dp_percentage"), F.asc("ticker"))
    return (load.where(F.col("darkpool_volume") > 0)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("trading_date", "rank", "ticker", "dp_percentage", "short_volume", "darkpool_volume"))


def late_corrections(daily: DataFrame) -> DataFrame:
    """Rows whose own date differs from the date of the file they came in."""
    own = F.regexp_replace(F.col("trading_date"), "-", "")
    days_late = F.datediff(F.to_date(F.col("file_date"), "yyyyMMdd"), strict_date(F.col("trading_date")))
    return (daily.where(own != F.col("file_date"))
            .select("file_date", "line_no", "trading_date", "ticker", days_late.alias("days_late")))


def latest_per_ticker(load: DataFrame) -> DataFrame:
    """Per ticker as given, the row with the latest trade day and the number of days."""
    rec = F.struct("trade_day", "short_volume", "darkpool_volume", "dp_percentage")
    return (load.where(F.col("trade_day").isNotNull())
            .groupBy("ticker")
            .agg(F.max_by(rec, F.col("trade_day")).alias("r"), F.count(F.lit(1)).alias("days_reported"))
            .select("ticker", "r.trade_day", "r.short_volume", "r.darkpool_volume", "r.dp_percentage",
                    "days_reported"))


def ticker_summary(days: DataFrame) -> DataFrame:
    """Per normalised ticker over all days: coverage, pooled and maximum short share."""
    total = F.sum(exact("darkpool_volume"))
    return (days.groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("n_days"), F.min("trade_day").alias("first_day"),
                 F.max("trade_day").alias("last_day"),
                 F.when(total != 0, F.sum(exact("short_volume")).cast("double") / total.cast("double")).alias("pooled_share"),
                 F.max("dp_percentage").alias("max_pct"),
                 F.count(F.when(F.col("darkpool_volume") == 0, 1)).alias("n_zero_total")))


def market_share(load: DataFrame, spikes: DataFrame) -> DataFrame:
    """Per trade day: rows, summed volumes, pooled share and the number of spikes.

    The share comes from exact sums; a total that 64 bits can't hold is null.
    """
    per_day = (load.where(F.col("trade_day").isNotNull())
               .groupBy("trade_day")
               .agg(F.count(F.lit(1)).alias("n_tickers"), F.sum(exact("short_volume")).alias("_short"),
                    F.sum(exact("darkpool_volume")).alias("_total")))
    spike_days = spikes.groupBy("trade_day").agg(F.count(F.lit(1)).alias("n_spikes"))
    return (per_day.join(spike_days, "trade_day", "left")
            .select("trade_day", "n_tickers", F.col("_short").try_cast("bigint").alias("total_short"),
                    F.col("_total").try_cast("bigint").alias("total_volume"),
                    F.when(F.col("_total") != 0, F.col("_short").cast("double") / F.col("_total").cast("double"))
                    .alias("pooled_share"),
                    F.coalesce("n_spikes", F.lit(0)).alias("n_spikes")))


def share_quantiles(load: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the short share per trade day."""
    q = F.percentile_approx("dp_percentage", [0.5, 0.9], accuracy)
    return (load.where(F.col("trade_day").isNotNull() & (F.col("darkpool_volume") > 0))
            .groupBy("trade_day")
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
            .select("trade_day", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def stated_values(daily: DataFrame) -> DataFrame:
    """The value that each file states for a (trading_date, ticker): that of its lowest line."""
    best = F.min_by(F.struct("short_volume", "darkpool_volume", "dp_percentage"), F.col("line_no"))
    return (daily.groupBy("file_date", "trading_date", "ticker").agg(best.alias("r"))
            .select("file_date", "trading_date", "ticker", "r.*"))


def value_versions(stated: DataFrame) -> DataFrame:
    """Every value that a (trading_date, ticker) has had, with the file dates between which it held.

    A stated value is a new version if it differs from the one before it in file order.
    The windows hold one row per file that mentions the key.
    """
    key = Window.partitionBy("trading_date", "ticker").orderBy("file_date")
    volumes = F.struct("short_volume", "darkpool_volume")
    changes = stated.withColumn("_before", F.lag(volumes).over(key)).where(
        F.col("_before").isNull() | (F.col("_before") != volumes))
    return changes.select("trading_date", "ticker", F.row_number().over(key).alias("version"), "short_volume",
                          "darkpool_volume", "dp_percentage", F.col("file_date").alias("known_from"),
                          F.lead("file_date").over(key).alias("known_to"))


def versions_as_of(versions: DataFrame, day: str) -> DataFrame:
    """The one version per key that was known once the file of ``day`` (YYYYMMDD) had come."""
    return versions.where((F.col("known_from") <= day) & (F.col("known_to").isNull() | (F.col("known_to") > day)))
