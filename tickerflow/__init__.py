"""tickerflow: Spark jobs over securities filings, daily short-sale volume and market news.

Raw landed inputs (feed snapshots, submission files, daily short-volume lines and news
snapshots) become typed, deduplicated tables of insider trades, clean filing texts,
short-volume ratios and ticker-tagged stories.  Those tables combine into risk signals
and are delivered as JSON messages.  The same DataFrame operators serve batch backfills
and Structured Streaming.

Layout:
    sources/    readers of the raw tables and parsers of the landed formats
    functions/  column expressions shared by the operators
    operators/  DataFrame -> DataFrame transformations
    plans/      named jobs taking (spark, data_dir) and returning a DataFrame
    streaming/  Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
