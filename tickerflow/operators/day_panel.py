"""Daily features per ticker that were known before each trading day, and a forecast from them."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerflow.functions.values import norm_ticker, utc_day
from tickerflow.operators.short_volume import moving_share, short_spikes

NOT_A_TICKER = ["UNKNOWN", "MARKET", ""]
PANEL_COLUMNS = ["ticker", "trade_day", "dp_percentage", "pooled_share", "is_spike", "n_filings", "insider_net",
                 "n_stories", "next_spike"]


def daily_events(records: DataFrame, news: DataFrame) -> DataFrame:
    """Filings, net insider shares and stories per ticker and the UTC day on which they became known."""
    net = F.when(F.col("transaction_type") == "Buy", F.col("shares_traded")).when(
        F.col("transaction_type") == "Sell", -F.col("shares_traded")).otherwise(0.0)
    day = utc_day(F.col("first_poll_ts")).alias("day")
    filings = records.select(norm_ticker(F.col("ticker")).alias("ticker"), day, F.lit(1).alias("filing"),
                             net.alias("net"), F.lit(0).alias("story"))
    stories = news.select(F.explode(F.array_distinct(F.transform("all_tickers", norm_ticker))).alias("ticker"), day,
                          F.lit(0).alias("filing"), F.lit(0.0).alias("net"), F.lit(1).alias("story"))
    return (filings.unionByName(stories).where(~F.col("ticker").isin(NOT_A_TICKER)).groupBy("ticker", "day")
            .agg(F.sum("filing").alias("n_filings"), F.sum("net").alias("insider_net"),
                 F.sum("story").alias("n_stories")))


def day_panel(days: DataFrame, events: DataFrame, reach: int = 30) -> DataFrame:
    """One row per ticker and trading day, with the events of the ``reach`` days before it.

    ``days`` has one row per ticker and trading day, ``events`` one per ticker and calendar day.
    Both go through one window per ticker, which therefore holds two rows a day at most.
    All later steps are windows per ticker too, so the rows are shuffled only once.
    ``next_day`` is the ticker's next trading day.
    """
    volume = ["short_volume", "darkpool_volume", "dp_percentage"]
    rows = days.where(F.col("ticker").isNotNull()).select("ticker", "trade_day", *volume, F.col("trade_day").alias("day"))
    both = rows.unionByName(events, allowMissingColumns=True)
    before = (Window.partitionBy("ticker").orderBy(F.unix_date("day")).rangeBetween(-reach, -1))
    sums = {c: F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("n_filings", "insider_net", "n_stories")}
    following = Window.partitionBy("ticker").orderBy("trade_day")
    panel = both.withColumns(sums).where(F.col("trade_day").isNotNull())
    return (short_spikes(moving_share(panel, keep=[*volume, *sums]), every_day=True)
            .withColumn("next_spike", F.lead("is_spike").over(following))
            .withColumn("next_day", F.lead("trade_day").over(following))
            .select(*PANEL_COLUMNS, "next_day"))


# Counts and share numbers span many magnitudes, so they enter as logarithms; a missing share counts as none.
# So does the usual share: a spike is a multiple of it, which a ticker with a low one reaches more easily.
FEATURES = {
    "day_share": "coalesce(dp_percentage, 0D) / 100",
    "usual_share": "ln(0.01D + coalesce(pooled_share, 0D))",
    "spike_today": "double(is_spike)",
    "filings": "ln(1D + n_filings)",
    "stories": "ln(1D + n_stories)",
    "insider_flow": "coalesce(signum(nanvl(insider_net, 0D)) * ln(1D + least(abs(nanvl(insider_net, 0D)), 1e18D)), 0D)",
}


def fit_spike_model(panel: DataFrame) -> PipelineModel | None:
    """A logistic regression of ``next_spike`` on the row's own features; None without rows to learn from."""
    known = panel.where(F.col("next_spike").isNotNull()).withColumn("label", F.col("next_spike").cast("double"))
    if known.isEmpty():
        return None
    features = SQLTransformer(statement="SELECT *, " + ", ".join(f"{e} AS {n}" for n, e in FEATURES.items())
                                        + " FROM __THIS__")
    return Pipeline(stages=[features, VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                            LogisticRegression(regParam=1e-4, maxIter=50)]).fit(known)


def spike_probability(panel: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``probability`` of a spike on the ticker's next trading day; one half without a model.

    It stays a millionth away from 0 and 1, which a model of days without any spike would give.
    """
    if model is None:
        return panel.select("ticker", "trade_day", F.lit(0.5).alias("probability"))
    chance = vector_to_array("probability")
    spike = F.when(F.size(chance) > 1, F.get(chance, 1)).otherwise(0.0)
    return model.transform(panel).select("ticker", "trade_day",
                                         F.greatest(F.least(spike, F.lit(1 - 1e-6)), F.lit(1e-6)).alias("probability"))
