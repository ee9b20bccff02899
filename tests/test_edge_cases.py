"""Worked examples for each landed format.  All inputs here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickerflow.functions.values import round2
from tickerflow.operators import filings as fops
from tickerflow.operators import news as nops
from tickerflow.operators import short_volume as sops
from tickerflow.sources.filing_feed import feed_entries
from tickerflow.sources.news_feed import news_stories, rejected_stories

T0 = dt.datetime(2024, 1, 5, 12, 0, 0)


def _lines(spark, date, lines):
    return spark.createDataFrame([(date, i, l) for i, l in enumerate(lines)], "file_date string, line_no int, line string")


def test_short_volume_file(spark):
    lines = _lines(spark, "20240105", [
        "Date|Symbol|ShortVolume|ShortExemptVolume|TotalVolume|Market",
        "20240105|AAA|250|0|1000|B,Q,N", "20240105|BBB|5|0|0|Q", "20240105|CCC|10.5|0|100|Q",
        "20240105|DDD|1|0|32|Q", "20240105|EEE|1|0|4000|Q", "20240105|FFF|300|0|200", "20240105|GGG|1|0", "7",
        "20240105|HHH|-5| 5 |99999999999999999999|Q\r", ""])
    rows = {r.ticker: r for r in sops.daily_rows(lines).collect()}
    assert [(rows[t].short_volume, rows[t].darkpool_volume, rows[t].dp_percentage) for t in
            ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF", "HHH"]] == [
        (250, 1000, 25.0), (5, 0, 0.0), (0, 100, 0.0), (1, 32, 3.12), (1, 4000, 0.03), (300, 200, 150.0), (0, 0, 0.0)]
    assert {r.trading_date for r in rows.values()} == {"2024-01-05"}
    rejected = {(r.line_no, r.reason) for r in sops.rejected_lines(lines).collect()}
    assert rejected == {(7, "too_few_fields"), (8, "too_few_fields"), (10, "blank")}
    counts = sops.file_counts(lines).collect()[0]
    assert (counts.n_lines, counts.n_records, counts.n_dropped) == (11, 7, 3)


def test_header_only_file_gives_an_empty_batch(spark):
    lines = _lines(spark, "20240308", ["Date|Symbol|ShortVolume|ShortExemptVolume|TotalVolume|Market"])
    b = sops.daily_batches(lines).collect()
    assert [(r.date, r.n_records, r.records) for r in b] == [("20240308", 0, [])]


def test_first_arrival_keeps_the_earliest_file(spark):
    a = _lines(spark, "20240105", ["h", "20240105|AAA|1|0|10|Q"])
    b = _lines(spark, "20240108", ["h", "20240105|AAA|9|0|10|Q", "20240108|AAA|2|0|10|Q"])
    load = {(r.trading_date, r.short_volume) for r in sops.load_rows(sops.daily_rows(a.unionByName(b))).collect()}
    assert load == {("2024-01-05", 1), ("2024-01-08", 2)}


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)), min_size=1, max_size=40))
def test_rounding_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "s bigint, t bigint")
    got = [r.p for r in df.select(round2(F.col("s") / F.col("t") * F.lit(100.0)).alias("p")).collect()]
    assert got == [round((s / t) * 100, 2) for s, t in pairs]


FEED = """<?xml version="1.0"?>
<feed xmlns="http://www.w3.org/2005/Atom">
  <entry><title>4 - Acme Corp</title><link href="https://filings.example/1-index.htm"/></entry>
  <entry><title>4/A - Acme Corp</title><link href="https://filings.example/2-index.htm"/></entry>
  <entry><title>424B4 - Acme &amp; Co</title><link href="https://filings.example/3-index.htm"/></entry>
  <entry><title></title><link href="https://filings.example/4-index.htm"/></entry>
  <entry><title>4 - No Link</title></entry>
  <entry><title>4 - No Href</title><link rel="alternate"/></entry>
  <entry><title>4 - Two Links</title><link href="a"/><link href="b"/></entry>
</feed>"""


def test_feed_entries_and_form_test(spark):
    snaps = spark.createDataFrame([(T0, "4", FEED), (T0, "4", FEED[:120]), (T0, "4", None)],
                                  "poll_ts timestamp, poll_form string, body string")
    entries = feed_entries(snaps)
    got = [(r.pos, r.title, r.link) for r in entries.orderBy("pos").collect()]
    assert got == [(0, "4 - Acme Corp", "https://filings.example/1-index.htm"),
                   (1, "4/A - Acme Corp", "https://filings.example/2-index.htm"),
                   (2, "424B4 - Acme & Co", "https://filings.example/3-index.htm"),
                   (5, "4 - No Href", ""), (6, "4 - Two Links", "a")]
    kept = [r.pos for r in fops.form_test(entries).orderBy("pos").collect()]
    assert kept == [0, 2, 5, 6]
    assert [r.pos for r in fops.form_test(entries, exact=True).orderBy("pos").collect()] == [0, 5, 6]


FORM4 = """<SEC-HEADER>x</SEC-HEADER>
<XML>
<?xml version="1.0"?>
<ownershipDocument xmlns="urn:example">
  <issuer><issuerTradingSymbol>{sym}</issuerTradingSymbol></issuer>
  <nonDerivativeTable>
    <nonDerivativeTransaction>
      <transactionDate><value>2024-01-05</value></transactionDate>
      <transactionAmounts>
        <transactionShares><value>{shares}</value></transactionShares>
        <transactionAcquiredDisposedCode><value>{code}</value></transactionAcquiredDisposedCode>
      </transactionAmounts>
    </nonDerivativeTransaction>
    <nonDerivativeTransaction><transactionDate><value>2024-01-06</value></transactionDate></nonDerivativeTransaction>
  </nonDerivativeTable>
</ownershipDocument>
</XML>"""


def _resolve(spark, items):
    filings = spark.createDataFrame(
        [(f"https://filings.example/{i}-index.htm", f"{form} - X", form, T0, 0) for i, (form, _) in enumerate(items)],
        "raw_link string, filing_title string, poll_form string, first_poll_ts timestamp, pos int")
    subs = spark.createDataFrame([(f"https://filings.example/{i}.txt", c) for i, (_, c) in enumerate(items)],
                                 "submission_link string, content string")
    return {int(r.raw_link.split("/")[-1].split("-")[0]): r for r in fops.resolve_filings(filings, subs).collect()}


def test_insider_trades(spark):
    cases = [("acme", "1500.5", "D"), ("acme", ".5", "A"), ("acme", "5.", "a"), ("acme", "-5", "D"),
             ("acme", "1,000", "D"), ("acme", "1e3", "D"), ("acme", " 5 ", "D"), ("", "1.2.3", "X"), ("acme", "", "")]
    items = [("4", FORM4.format(sym=s, shares=n, code=c)) for s, n, c in cases]
    items += [("4", "no block here"), ("4", "<xml>lower</xml>"), ("4", "<XML><ownershipDocument><a></XML>"),
              ("4", "<XML><ownershipDocument><nonDerivativeTable/></ownershipDocument></XML>"), ("4", None)]
    got = _resolve(spark, items)
    assert [(got[i].ticker, got[i].transaction_date, got[i].shares_traded, got[i].transaction_type) for i in range(9)] == [
        ("acme", "2024-01-05", 1500.5, "Sell"), ("acme", "2024-01-05", 0.5, "Buy"), ("acme", "2024-01-05", 5.0, "Other"),
        ("acme", "2024-01-05", 0.0, "Sell"), ("acme", "2024-01-05", 0.0, "Sell"), ("acme", "2024-01-05", 0.0, "Sell"),
        ("acme", "2024-01-05", 0.0, "Sell"), ("", "2024-01-05", 0.0, "Other"), ("acme", "2024-01-05", 0.0, "Other")]
    assert [got[i].reason for i in range(9, 14)] == ["no_xml", "no_xml", "bad_xml", "no_transaction", "no_submission"]


TEXT = ("COMPANY CONFORMED NAME: Acme Corp\nCENTRAL INDEX KEY: 0000000001\nTRADING SYMBOL: acme.b\n<DOCUMENT>\n<TYPE>8-K\n"
        "<TEXT>{body}</TEXT>\n</DOCUMENT>\n<DOCUMENT>\n<TYPE>EX-99\n<TEXT>attachment</TEXT>\n</DOCUMENT>")


def test_filing_text(spark):
    bodies = ["<style>p{}</style><p>R&amp;D&nbsp;rose</p><table><tr><td>9</td></tr></table><p>again.</p>",
              "a<table><tr><td><table></table>x</td></tr></table>b", "Ac<b>me</b><!-- note -->",
              '<script>var t="</p>";</script>ok', "&lt;b&gt; &amp;lt;", "", "x" * 30001,
              "a < b <table><tr><td>gone", "<TABLE>up</Table>per</table>case"]
    items = [("8-K", TEXT.format(body=b)) for b in bodies]
    items += [("13D", "<p>a &amp; b</p><script>x</script>"), ("S-1", "TRADING SYMBOL:\n  zz9\n<p>x</p>")]
    got = _resolve(spark, items)
    assert [got[i].raw_text for i in range(len(bodies))] == [
        "R&D rose again.", "a b", "Ac me", "ok", "<b> &lt;", "", "x" * 30000, "a < b", "per case"]
    assert got[0].ticker == "ACME" and got[0].company_name == "Acme Corp" and got[0].doc_type == "8-K"
    assert got[9].raw_text == " a &amp; b x " and got[9].ticker == "UNKNOWN" and got[9].has_document is False
    assert got[10].ticker == "ZZ"
    assert all(got[i].reason is None for i in got)


NEWS = ('{"stories": [{"id": "s3", "title": "Merger", "url": "https://news.example/3", "time": 1704456000000,'
        ' "tags": ["deal", "tt:acme", "TT:skip", "tt:bolt", "tt:acme"]}, {"id": "s2", "tags": ["acme"]},'
        ' {"id": "", "title": "No id"}, {"id": "s1", "tags": ["tt:", "tt:att:x"]}, {"id": 7, "time": "5"},'
        ' {"id": "s4", "time": 1.5, "tags": null, "title": null}]}')


def test_news_records(spark):
    snaps = spark.createDataFrame([(T0, NEWS), (T0, '{"stories": null}'), (T0, '{"stories": [{"id"'), (T0, None),
                                   (T0, '{"other": 1}')], "poll_ts timestamp, body string")
    recs = {r.story_id: r for r in nops.news_records(news_stories(snaps), None).collect()}
    assert set(recs) == {"s1", "s2", "s3", "7", "s4"}
    assert (recs["s1"].ticker, recs["s1"].all_tickers, recs["s1"].title, recs["s1"].news_link,
            recs["s1"].published_at) == ("", ["", "AX"], "No Title", "", 0)
    assert (recs["s2"].ticker, recs["s2"].all_tickers) == ("MARKET", [])
    assert (recs["s3"].ticker, recs["s3"].all_tickers, recs["s3"].published_at) == ("ACME", ["ACME", "BOLT", "ACME"],
                                                                                     1704456000000)
    assert recs["7"].published_at == 0 and recs["s4"].published_at == 0 and recs["s4"].title == "No Title"
    order = {r.story_id: r.seq for r in nops.dispatch_order(nops.news_records(news_stories(snaps), None)).collect()}
    assert [k for k, _ in sorted(order.items(), key=lambda kv: kv[1])] == ["s4", "7", "s1", "s2", "s3"]
    reasons = sorted((r.pos if r.pos is not None else -1, r.reason) for r in rejected_stories(snaps).collect())
    assert reasons == [(-1, "bad_json"), (-1, "no_stories"), (-1, "no_stories"), (-1, "null_body"), (2, "no_id")]


def test_many_tables_match_a_depth_tracker(spark):
    import re

    from tickerflow.functions.html import drop_tables

    def by_hand(text):
        out, depth = [], 0
        for piece in re.split(r"(?i)(?=<table[\s>/])|(?=</table\s*>)", text):
            if re.match(r"(?i)<table[\s>/]", piece):
                depth += 1
            elif re.match(r"(?i)</table\s*>", piece):
                depth = max(depth - 1, 0)
                if depth == 0:
                    out.append(" " + re.sub(r"(?i)\A</table\s*>", "", piece))
            elif depth == 0:
                out.append(piece)
        return "".join(out)

    body = "".join(f"w{i} <table><tr><td>{i}<table>in</table></td></tr></table> " for i in range(600)) + "</table>end"
    got = spark.createDataFrame([(body,)], "body string").select(drop_tables(F.col("body")).alias("t")).first()["t"]
    assert got == by_hand(body)


def test_inner_tables_go_first_without_other_results(spark):
    from tickerflow.functions.html import drop_tables, strip_tags
    bodies = ["a<table>b</table>c", "a<TABLE x>b<table>c</table >d</table>e<table>f", "a</table>b<table/>c</table>d",
              "a<table>b<table>c</table>d", "a<tables>b</tables><table>c</tables>d</table\n>e", "a<table>b</table x>c</table>d"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    whole = F.regexp_replace(drop_tables(F.col("body")), "<[^>]*>", " ")
    squeezed = [F.regexp_replace(t, " +", " ") for t in (strip_tags(F.col("body")), whole)]
    assert all(r[0] == r[1] for r in df.select(*squeezed).collect())


def test_long_and_unclosed_tags(spark):
    from tickerflow.functions.html import html_to_text
    bodies = [f"<p>a</p><div {'x' * 400_000}>b</div>", f"a <div {'x ' * 200_000}", "<p title=\"1 > 0\">c</p>"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    texts = {r.i: r.t for r in df.select("i", html_to_text(F.col("body")).alias("t")).collect()}
    assert (texts[0], texts[2]) == ("a b", "c") and texts[1].startswith("a <div")


def test_only_whole_feeds_are_read(spark):
    entry = "<entry><title>4 - A</title><link href='x'/></entry>"
    feed = f"<feed>{entry}</feed>"
    prefixed = ("<a:feed xmlns:a='atom' xmlns:o='other'><a:entry><o:title>no</o:title><a:title>4 - A</a:title>"
                "<a:link href='x'/></a:entry></a:feed>")
    hidden = f"<feed><!-- </feed> <![CDATA[ -->{entry}<note><![CDATA[</feed> <!-- ]]></note><?x </feed> ?></feed>"
    good = [feed, hidden, f"<?xml version='1.0'?>\n<!-- c -->{feed} \n<!-- end -->", prefixed]
    bad = [feed + "junk", feed + "<x", feed + feed, feed + "<x/>", "junk" + feed, feed[:-3], feed + "<![CDATA[ ]]>", feed + "<!-- c", None]
    df = spark.createDataFrame([(T0, str(i), b) for i, b in enumerate(good + bad)],
                               "poll_ts timestamp, poll_form string, body string")
    found = feed_entries(df).collect()
    assert sorted((r.poll_form, r.title, r.link) for r in found) == [(str(i), "4 - A", "x") for i in range(len(good))]


def test_only_whole_ownership_documents_are_read(spark):
    tx = ("<{p}nonDerivativeTable><{p}nonDerivativeTransaction><{p}transactionDate><{p}value>2024-01-02</{p}value>"
          "</{p}transactionDate></{p}nonDerivativeTransaction></{p}nonDerivativeTable>")
    doc = lambda p="": f"<{p}ownershipDocument>{tx.format(p=p)}</{p}ownershipDocument>"
    cases = {"plain": (doc(), None), "prefix": (doc("n:").replace("Document>", "Document xmlns:n='u'>", 1), None),
             "junk": (doc() + "junk", "bad_xml"), "second": (doc() + doc(), "bad_xml"),
             "other": ("<other/>", "no_transaction"),
             "spaces": (f"<?xml version='1.0'?>{' ' * 100_000}{doc()}", None),
             "hidden end": (doc().replace("<non", "<!-- </ownershipDocument> --><non", 1), None)}
    df = spark.createDataFrame([(k, "4", f"<XML>{x}</XML>") for k, (x, _) in cases.items()],
                               "k string, poll_form string, content string")
    found = {r.k: r.reason for r in fops.parse_ownership(df).select("k", fops.rejection_reason().alias("reason")).collect()}
    assert found == {k: reason for k, (_, reason) in cases.items()}


def test_only_whole_json_bodies_are_read(spark):
    good = '{"stories":[{"id":"s1","id":"s2"}]}'
    bodies = [good, good + " junk", good + good, good + ',"x":1', good[:-1], "[" + good, None]
    df = spark.createDataFrame([(T0, b) for b in bodies], "poll_ts timestamp, body string")
    assert [r.story_id for r in news_stories(df).collect()] == ["s2"]
    assert sorted(r.reason for r in rejected_stories(df).collect()) == ["bad_json"] * 5 + ["null_body"]


def test_volumes_at_the_64_bit_limit(spark):
    top = 2**63 - 1
    days = [("A", dt.date(2024, 1, i + 1), top // 3, top, 33.3) for i in range(20)]
    half = -(-(top // 3 * 3) // 2)  # one and a half times the share before, to the unit
    days += [("A", dt.date(2024, 1, 21), half, top, 50.0), ("B", dt.date(2024, 1, 21), half - 1, top, 50.0)]
    days += [("B", *d[1:]) for d in days[:20]]
    df = spark.createDataFrame(days, "ticker string, trade_day date, short_volume long, darkpool_volume long, dp_percentage double")
    assert [r.ticker for r in sops.short_spikes(df).collect()] == ["A"]
    assert all(0.3 < r.pooled_share < 0.4 for r in sops.moving_share(df).collect())
    assert all(0.3 < r.pooled_share < 0.4 for r in sops.ticker_summary(df).collect())
    load = df.withColumnRenamed("dp_percentage", "pct")
    totals = {r.trade_day.day: r for r in sops.market_share(load, sops.short_spikes(df)).collect()}
    assert 0.3 < totals[1].pooled_share < 0.4 and totals[1].total_volume is None


def test_quotes_outside_values_are_text(spark):
    from tickerflow.functions.html import html_to_text
    bodies = {"<p class=it's>Hello I don't know</p><p>Second</p>": "Hello I don't know Second",
              "<a href = '>' title=\"a>b\" x=1>in</a> it's": "in it's", "<p id=''>a</p><br'>b": "a b",
              "<p " + "a='b' " * 50_000 + ">c": "c"}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.t for r in df.select("body", html_to_text(F.col("body")).alias("t")).collect()} == bodies


def test_company_names_between_long_spaces(spark):
    from tickerflow.sources.submissions import company_name
    gap, name, end = " \n" * 50_000, "COMPANY CONFORMED NAME:", "CENTRAL INDEX KEY:"
    cases = {f"{name}{gap}Acme{gap}Ltd{gap}{end} 1": f"Acme{gap}Ltd", f"{name}{gap}": None, f"{name}{gap}{end}": "",
             f"{name} {end}": None, f"{name}Acme {end}": None, f"{name} Acme{end} {end}": f"Acme{end}"}
    df = spark.createDataFrame(list(enumerate(cases)), "i int, content string")
    assert [r.n for r in df.select("i", company_name(F.col("content")).alias("n")).orderBy("i").collect()] == list(cases.values())


def test_title_revisions_are_found_without_sorting_all_sightings(spark):
    """The sightings are made up: a poll that lists a story twice, one without a title and one without a time."""
    rows = [(2, 0, "a", "new"), (1, 0, "a", "lower place"), (1, 3, "a", "first"), (3, 0, "a", "new"), (3, 1, "a", None),
            (1, 1, "b", None), (4, 0, "b", "named"), (1, 2, "c", "same"), (2, 2, "c", "same"),
            (1, 0, "d", "timed"), (None, 0, "d", "untimed")]
    stories = spark.createDataFrame(rows, "poll int, pos int, story_id string, title string").selectExpr(
        "timestamp_seconds(poll) AS poll_ts", "pos", "story_id", "title", "'u' AS url", "1L AS time", "array('tt:x') AS tags")
    found = nops.title_revisions(stories)
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
    got = found.selectExpr("story_id", "first_title", "new_title", "unix_seconds(first_seen_ts)").collect()
    assert sorted(map(tuple, got)) == [("a", "first", "lower place", 1), ("a", "first", "new", 2), ("b", "No Title", "named", 4),
                                       ("d", "untimed", "timed", 1)]
