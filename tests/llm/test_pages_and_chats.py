"""Operators over web pages and conversations."""

from pyspark.sql import functions as F

from entityflow.llm import chat, page_text, url_rules
from entityflow.llm.jobs import HOST_RULES

# Made up for the test: a page with everything around its article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li>Home<li>News</ul></nav>
<div class="cookie-notice">We use cookies</div><{0}><h1>Title &amp; more</h1><p>One <b>t</b>wo<br>three<p>four&nbsp; five</p></{1}>
<div class="comments"><p>First!</p></div><form><p>Name</p></form><footer>&copy; me</footer></body></html>"""
TEXT = "Title & more\n\nOne two three\n\nfour five"


def test_article_is_found_by_its_hosts_wrapper(spark):
    rows = [(1, "http://a.x/1", PAGE.format("article", "article")), (2, "http://b.x/1", PAGE.format('div id="content"', "div"))]
    rows += [(3, "http://a.x/2", None), (4, None, ""), (5, "http://a.x/3", PAGE.format("article", "article")[:-190]), (6, "http://a.x/4", "plain")]
    pages = spark.createDataFrame([(*r, "h") for r in rows], "page_id int, url string, html string, host string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got[1] == got[2] == TEXT
    assert (got[3], got[4], got[6]) == ("", "", "plain") and TEXT.startswith(got[5][:30])
    assert page_text.extract_text(pages.limit(0)).isEmpty()


def test_alignment_gives_optional_and_repeated_groups():
    wrapper = page_text.align("body h1 # /h1 p # /p /body".split(), page_text.fold("body div # /div h1 # /h1 p # /p p # /p /body".split()))
    assert [t for t in wrapper if t.endswith("?")] == ["div?", "#?", "/div?"]
    assert "p+" in wrapper


def test_given_rules_by_host_and_path(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        ("HTTP://A.Example.NET/en/1?x", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("x://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://net?/", "net", "", None, "allow"),
        ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        ("http://b.example.com/de/#a", "b.example.com", "/de/", "example.com/de/", "block"),
        ("a?u=http://b.org/fr/x", "b.org", "/fr/x", "org/fr/", "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "r") for i, c in enumerate(cases)], "page_id int, url string, rule string")
    for row in url_rules.judge_urls(pages, HOST_RULES, {}).collect():
        assert tuple(row)[1:5] == cases[row.page_id][1:]


def test_mined_rules_block_combinations(spark):
    # Made up: pages about x on spam hosts are unwanted, all others are fine.
    rows = [(f"http://a.{'spam' if k % 5 == 0 else 'good'}.com/{'x' if k % 2 else 'y'}/{k}", int(k % 10 == 5)) for k in range(400)]
    mined = url_rules.mine_rules(spark.createDataFrame([*rows, (None, 1), ("x", None)], "url string, unwanted int"), confidence=0.8)
    assert frozenset({"spam", "x"}) in mined
    pages = spark.createDataFrame([(1, rows[5][0]), (2, rows[0][0]), (3, None)], "page_id int, url string")
    assert {r.page_id: r.verdict for r in url_rules.judge_urls(pages, [], mined).collect()} == {1: "block", 2: "allow", 3: "allow"}
    assert url_rules.mine_rules(spark.createDataFrame([], "url string, unwanted int")) == {}


EVENTS = "conv_id int, seq int, kind string, message_id string, role string, text string"


def test_logged_events_fold_into_final_messages(spark):
    # Made-up log: a regenerated answer, and a question edited after it was asked.
    log = [
        (1, 2, "delta", "m", "assistant", "He"), (1, 4, "delta", "m", None, "llo"), (1, 5, "regenerate", "m", None, None),
        (1, 6, "delta", "m", None, "Good "), (1, 7, "delta", "m", None, "day"), (1, 1, "message", "u", "user", "typo"), (1, 8, "edit", "u", None, "fixed"),
    ]
    rows = chat.fold_messages(spark.createDataFrame(log, EVENTS)).orderBy("seq").collect()
    assert [(r.role, r.text) for r in rows] == [("user", "fixed"), ("assistant", "Good day")]


def test_formatted_turns_can_be_read_back(spark):
    # Made-up texts that look like control strings, with and without escapes.
    turns = [("user\n\\n<|x", "a<|b<\\|c<\\\\|"), ("assistant", "<|im_end|>\n<|im_start|>"), ("assistant", ""), ("user", None), (None, "\\<|<<||>")]
    events = spark.createDataFrame([(1, k, "message", None, *turn) for k, turn in enumerate(turns)] * 2, EVENTS)
    one = chat.format_conversations(events).select(chat.formatted(F.col("segments")).alias("text"), chat.trained_text(F.col("segments")).alias("loss"))
    row = one.select("loss", chat.read_turns(F.col("text")).alias("turns")).first()
    assert [tuple(t) for t in row.turns] == [(r or "", t or "") for r, t in turns for _ in range(2)]
    assert row.loss == turns[1][1] * 2
    assert chat.format_conversations(events.limit(0)).isEmpty()


def test_which_part_of_a_page_is_its_text():
    def text(html):
        return page_text.main_text(html, page_text.main_element(page_text.skeleton(html).split()))

    article = "<article><header><h1>Title</h1></header><h2 id='comments-on-economy'>Comments on economy</h2><p>One<p>Two</article>"
    assert text(f"<body><header><p>Site</p></header>{article}<article class='teaser'><p>Read this</p></article></body>") == "Title\n\nComments on economy\n\nOne\n\nTwo"
    teasers = "<article class='teaser'><p>a</p><p>b</p></article>" * 3
    assert text(f"<body>{teasers}{article}</body>").startswith("Title")
    assert text("<body><header><p>Site</p></header><p>One</p><p>Two</p><footer>me</footer></body>") == "One\n\nTwo"


def test_long_groups_fold():
    group = [f"t{k}" for k in range(40)]
    assert page_text.fold(group * 5 + ["end"]) == [f"{t}+" for t in group] + ["end"]


def test_rules_of_many_tokens_are_mined(spark):
    long = "/".join(f"part{chr(97 + k)}" for k in range(26))
    rows = [(f"http://bad.example/{long}/{k}", 1) for k in range(40)] + [(f"http://good{k % 7}.example/page/{k}", 0) for k in range(300)]
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "url string, unwanted int"))
    assert {"bad", *long.split("/")} in [set(tokens) for tokens in mined]
    urls = spark.createDataFrame([(1, f"http://bad.example/{long}/new"), (2, "http://good1.example/page/new")], "page_id int, url string")
    assert [r.verdict for r in url_rules.judge_urls(urls, [], mined).orderBy("page_id").collect()] == ["block", "allow"]
