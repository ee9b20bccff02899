"""Main text of pages with known content. All pages are made up for the test."""

import random

from tickerflow.llm import html_content as hc

ARTICLE = "<h1>A  title</h1><p>First &amp; <b>bold</b>er text\nhere.<p>Second<br>line &#233;</p><ul><li>One point</li></ul>"
TEXT = "A title\nFirst & bolder text here.\nSecond line é\nOne point"
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><header>Site name</header>
<nav><ul><li><a href="/a">Home page</a></li><li><a href="/b">All the news</a></li></ul></nav>
<script>var x = "<p>no</p>";</script><div class="cookie-notice">We use cookies to do things</div>
<{tag}>{article}<div class="ad">Buy this now</div><p>{last}</p></{tag}>
<aside>More stories to read</aside><div id="comments"><p>I do not agree with this at all, says a reader.</p></div>
<form><label>Your name</label></form><footer>&copy; Some company</footer></body></html>"""


def page(tag="article", last="The end."):
    return PAGE.format(tag=tag, article=ARTICLE, last=last)


def test_pages(rows):
    rng = random.Random(1)
    lasts = [" ".join(rng.choices(["some", "more", "words"], k=rng.randint(1, 30))) for _ in range(20)]
    pages = rows("page_id long, html string, text string", *[(i, page(last=t), "old") for i, t in enumerate(lasts)],
                 (100, page("main", "x"), None), (101, page("div", "x"), None), (102, None, None), (103, "", None),
                 (104, "<nav><a href=x>menu</a></nav>", None), (105, "only text", None), (106, "<p>" * 3000 + "deep", None),
                 (None, page(last="x"), None))
    found = {r["page_id"]: r["text"] for r in hc.extract_main_text(pages, hc.fit_weights(pages)).collect()}
    assert found == {i: f"{TEXT}\n{t}" for i, t in enumerate(lasts)} | {
        100: f"{TEXT}\nx", 101: f"{TEXT}\nx", None: f"{TEXT}\nx", 102: "", 103: "", 104: "", 105: "only text", 106: "deep"}


def test_best_region_equals_all_regions():
    rng = random.Random(2)
    for _ in range(300):
        items = [(-rng.random(), rng.uniform(-3, 3)) for _ in range(rng.randint(1, 12))]
        total = lambda a, b: sum(x + y for x, y in items[a:b + 1]) - items[a][0]
        first, last = hc.best_region(items)
        best = max(total(a, b) for a in range(len(items)) for b in range(a, len(items)))
        assert (last < 0 and best <= 0) or abs(total(first, last) - best) < 1e-9


def test_missing_end_tags_hide_no_text():
    body = "<article><p>Some words of the article.</p></article>"
    for start in ("<head><title>T</title><body>", "<head><meta charset=utf-8><script>'<p>no</p>'</script>", "<svg viewBox='0 0 1 1'/>",
                  "<svg><path d='M0 0'>", "<button>", "<head><title>T</title></head><svg><text>no</text></svg>"):
        for end in ("", "<svg><text>no</text></svg><button>no</button>"):
            assert hc.main_text(start + body + end) == hc.plain_text(start + body + end) == "Some words of the article."


def test_names_of_wrappers_hide_no_article(rows):
    text = "<h1>The title</h1><p>Some words of the article and some more.</p>"
    menu = "<nav><a href=x>Home page</a></nav>"
    wrapped = {"<form id=aspnetForm>{}</form>": 2, '<div class="content no-sidebar">{}</div>': 2,
               '<div id="main-with-sidebar">{}</div>': 2, '<div class="sidebar layout">{}</div>': 2,
               '<article><section class="discussion">{}</section></article>': 1,
               '<article><div class="legal">{}</div></article>': 1,
               '<article><table class="side-by-side"><tr><td>{}</table></article>': 1}
    learned = hc.fit_weights(rows("page_id long, html string", *[(i, page()) for i in range(20)]))
    for weights in (hc.ContentWeights(), learned):
        for wrapper, ways in wrapped.items():
            for inner in (f"<article>{text}</article>", text)[2 - ways:]:
                found = hc.main_text(menu + wrapper.format(inner), weights)
                assert found == "The title\nSome words of the article and some more.", wrapper
        comment = "<div id=comments><article class=comment><p>I do not agree.</p></article></div>"
        assert hc.main_text(f"<article>{text}{comment}</article>{comment}", weights).endswith("some more.")


def test_quotes_outside_values_are_text():
    assert hc.main_text("<p class=it's>Hello I don't know</p><p>Second</p>") == "Hello I don't know\nSecond"
    assert hc.main_text("<p title='a > b' class=\"x>y\">Text</p>") == "Text"


def test_empty_table_and_long_page(rows):
    pages = rows("page_id long, html string")
    assert hc.extract_main_text(pages, hc.fit_weights(pages)).count() == 0
    assert len(hc.main_text("<article>" + "<p class='a'>one more line</p>" * 40_000)) == 40_000 * 14 - 1
