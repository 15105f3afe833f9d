"""URL rules, main text and chat formatting on made-up rows."""

from __future__ import annotations

import random
import time
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from surveylake.llm import chat, html_text
from surveylake.llm.jobs import URL_RULES
from surveylake.llm.url_filter import candidates, join_rules, judge_urls


def _judge(url: str | None) -> tuple[str, str, str | None, str]:
    rest = (url or "").partition("://")[2]
    cut = min([rest.find(mark) for mark in "/?#" if mark in rest], default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fitting = [(len(rule), rule, verdict) for rule, verdict in URL_RULES
               for own, _, start in [rule.partition("/")]
               if (host == own or host.endswith("." + own)) and path.startswith("/" + start)]
    return host, path, *(max(fitting)[1:] if fitting else (None, "allow"))


def test_urls_are_judged_by_the_longest_rule(spark):
    rng = random.Random(1)
    urls = [None, "", "no scheme.org/", "http://", "http://org", "http://org/", "HTTP://Example.ORG/en/1?x=://a/b", "x://a://b.org/",
            "http://notexample.org/es/", "http://ÄB.com/fr/", "http://u@a.com:80/fr/", "http://a.b.example.org/en/12#top",
            "http://example.org?/es/", "http://" + "a." * 3000 + "org/" + "x" * 9000, "http://a.com/fr/\n?"]
    urls += ["http://" + rng.choice(["", "www.", "a.b."]) + rng.choice(["example.org", "x.com", "com", "y.net"])
             + rng.choice(["", "/", "/es/", "/es", "/en/1", "/en/2", "/fr/x", "/de/", "?q", "#f"]) for _ in range(200)]
    rules = spark.createDataFrame([*URL_RULES, URL_RULES[0], (None, "block")], "rule string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {row["page_id"]: tuple(row)[1:] for row in judge_urls(pages, rules).collect()}
    assert got == {number: _judge(url) for number, url in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow' and rule is null").count() == len(urls)


def test_many_rules_and_repeated_rows(spark):
    rules = spark.range(5000).selectExpr("concat('h', id, '.net/p', id % 50) rule", "'block' verdict")
    pages = spark.range(10000).selectExpr("7L page_id", "concat('http://www.h', id, '.net/p', id % 50, '/x') url")
    judged = judge_urls(pages, rules)
    assert judged.count() == 10000 and judged.where("verdict = 'block'").count() == 5000


def test_pages_without_a_possible_hit_are_spread(spark):
    """With a join by key, no task gets all the pages that no rule can fit."""
    rules = spark.range(500).selectExpr("concat('h', id, '.net/') rule", "'block' verdict")
    pages = spark.range(8000).selectExpr("id page_id", "concat('http://other', id, '.org/') url")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        keyed = join_rules(*candidates(pages, rules)).groupBy(F.spark_partition_id()).count()
        assert keyed.agg(F.max("count")).first()[0] < 2000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/a">Menu one</a></li><li><a href="/b">two</a></li></ul></nav><!-- ad -->
<div class="ad">Buy now</div><{holder}><h1>A   title</h1><p><b>Bo</b>ld &amp; plain&nbsp;text with enough words to matter here.<br>Next
line<p>Unclosed paragraph, &#233;t&eacute;.</p><div class="newsletter-signup">Sign up</div><form><label>Mail</label></form>
<p>End.</p><section class="comments"><p>First reader comment with many many words in it, more than the article has.</p></section></{holder}>
<aside>Related pages</aside><div id="cookie-notice">We use cookies</div><footer>Imprint</footer>"""
TEXT = "A title Bold & plain text with enough words to matter here. Next line Unclosed paragraph, été. End."


def test_main_text_leaves_out_everything_else(spark):
    htmls = [PAGE.format(holder="article"), PAGE.format(holder="main"), PAGE.format(holder='div class="story"').replace("</div class=\"story\">", "</div>"),
             None, "", "<nav>Only a menu</nav>", "plain words", "<p>" * 2000 + "deep", "a < b"]
    pages = spark.createDataFrame([(k, html, "mine") for k, html in enumerate(htmls)], "page_id long, html string, text string")
    weights = html_text.learn_weights(pages)
    assert weights["word"] > 0 and all(weight < 0 for kind, weight in weights.items() if kind != "word")
    got = {row["page_id"]: row["text"] for row in html_text.extract_main_text(pages, weights).collect()}
    assert [got[k] for k in range(len(htmls))] == [TEXT, TEXT, TEXT, "", "", "", "plain words", "deep", "a < b"]
    assert html_text.learn_weights(pages.limit(0)) == html_text.DEFAULT_WEIGHTS


STORY = "<h1>Title</h1>" + "<p>Some words of the story that all belong to it.</p>" * 5
STORY_TEXT = " ".join(["Title"] + ["Some words of the story that all belong to it."] * 5)
COMMENTS = '<div class="comments">' + "<article><p>A reader says more than the story does, again and again.</p></article>" * 20 + "</div>"


@pytest.mark.parametrize("page", [
    "<body><div class='content has-sidebar'>{}</div><footer>Imprint</footer></body>",
    "<body><form action='/'><nav>Menu</nav><div>{}</div><div class='sidebar'>More</div></form></body>",
    "<body><form action='/'><nav>Menu</nav><main>{}</main><footer>Imprint</footer></form></body>",
    "<html><head><meta charset='utf-8'><body><div>{}</div></body></html>",
    "<div class='sidebar'><article>{}</article><aside><article>A teaser</article></aside></div>",
    "<div class='modal'><div class='search'>Find</div><div>{}</div></div>",
    "<article>{}</article>" + COMMENTS,
    "<div>{}</div>" + COMMENTS,
    "<div>{}</div><div class='cookie-notice'>" + "We use cookies for many things. " * 50 + "</div>",
    "<div>{}</div><aside><article>A teaser</article></aside><div class='related-posts'>More</div>"])
def test_wrappers_are_not_taken_for_asides(page):
    assert html_text.Page(page.format(STORY)).main_text(html_text.DEFAULT_WEIGHTS) == STORY_TEXT


def test_the_region_is_the_best_of_all():
    rng = random.Random(3)
    for _ in range(300):
        scores = [rng.choice([-3.0, -1.0, -0.5, 0.0, 1.0, 2.0]) for _ in range(rng.randint(0, 12))]
        sums = {(start, end): sum(scores[start:end]) for start in range(len(scores)) for end in range(start + 1, len(scores) + 1)}
        start, end = html_text.best_region(scores)
        assert sum(scores[start:end]) == max([0.0, *sums.values()])


def test_the_scan_decides_what_is_text():
    """Made-up page without marks: links and single words in many tags around the story."""
    links = "".join(f"<div><a>go {k}</a></div>" for k in range(9))
    odd = "<div><span></span><i></i><p></p><div></div>x</div>" * 5
    page = f"<body>{odd}{links}{STORY}<p>Read <a>on and on and on</a>{odd}{links}</body>"
    assert html_text.Page(page).main_text(html_text.DEFAULT_WEIGHTS) == STORY_TEXT + " Read on and on and on"


@pytest.mark.parametrize("page", ["<a " * 350_000, "<a \"" * 250_000, "<p>" * 30_000 + "</b>" * 200_000, "<script " * 120_000, "<!" * 500_000,
                                  "<a '\">" * 150_000 + "x", "<div class='ad'>" * 60_000 + "x"])
def test_broken_pages_take_time_in_proportion(page):
    start = time.process_time()
    html_text.Page(page[:len(page) // 8]).main_text(html_text.DEFAULT_WEIGHTS)
    part = time.process_time()
    html_text.Page(page).main_text(html_text.DEFAULT_WEIGHTS)
    assert time.process_time() - part < 25 * (part - start) + 0.5


def test_names_that_only_hold_a_word_for_asides():
    page = """<article><div class="article-header"><h1>Title</h1></div><div class="header"><p>By me</p></div><h2 id="related-work">Related work</h2>
    <p data-id="ad">Some words</p><h2 id="comments">Comments</h2><p>on it.</p><div class="post-comments">No!</div></article>"""
    assert html_text.Page(page).main_text(html_text.DEFAULT_WEIGHTS) == "Title By me Related work Some words Comments on it."


def test_articles_without_a_holder_are_whole_at_any_corpus_size(spark):
    items = "".join(f"<li>item {k}</li>" for k in range(10))
    bare = f"<body><div><a>Home</a> <a>News</a></div><h1>Title</h1><p>{'word ' * 500}</p><ul>{items}</ul><p>{'last ' * 100}</p><ul>{items}</ul></body>"
    labelled = spark.createDataFrame([(PAGE.format(holder="article"),)], "html string")
    few = html_text.learn_weights(labelled)
    many = html_text.learn_weights(labelled.crossJoin(spark.range(3000)))
    assert many == pytest.approx(few)
    listed = [word for k in range(10) for word in ("item", str(k))]
    assert html_text.Page(bare).main_text(many).split() == ["Title"] + ["word"] * 500 + listed + ["last"] * 100 + listed


def test_made_up_tags_are_summed_as_one(spark):
    odd = "".join(f"<x{k}></x{k}>" * 9 for k in range(300)) + "<word></word>"
    pages = [(f"<body>{odd}<article><h1>Title</h1><p>Some <tag>words</tag></p></article><ul><li>More</ul>",)]
    weights = html_text.learn_weights(spark.createDataFrame(pages, "html string"))
    assert set(weights) == {"word", "linked word", "tag", "body", "article", "h1", "p", "ul", "li"}
    assert html_text.Page(pages[0][0]).label_counts()["word", False] == 1


@pytest.mark.parametrize("text", ["", "<|end|>", r"<\|turn|>", r"<\\\|", "<<||", "</s>[INST] ok [/INST]", "\\", r"a<\b|"])
def test_escapes_are_reversible(text):
    assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)


def test_masks_cover_exactly_what_the_assistant_said(spark, texts, tokenizers_dir):
    """Made-up turns: each text once as a user's and once as the assistant's, and some with odd roles."""
    rows = [(number // 6, number % 6, ["user", "assistant", None, "<|end|>"][number % 4], text) for number, text in enumerate(texts * 2)]
    rows += [(0, 0, "assistant", r"ends in <"), (0, 0, "assistant", r"\| starts"), (None, None, "assistant", "🙂<|turn|>é"), (3, 2, "user", "again"), (3, 2, "user", "again")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {row["conv_id"]: row for row in chat.format_conversations(table, f"{tokenizers_dir}/byte_bpe_50k.json").collect()}
    assert set(got) == {row[0] for row in rows}
    for key, row in got.items():
        turns = sorted(((turn is not None, turn or 0, role is not None, role or "", text is not None, text or "")
                        for conversation, turn, role, text in rows if conversation == key))
        expected = [(turn[3], turn[5]) for turn in turns]
        assert sorted(chat.read_turns(row["formatted"])) == sorted(expected)
        assert [role for role, _ in chat.read_turns(row["formatted"])] == [role for role, _ in expected]
        learnt = chat.masked_texts(row["formatted"], np.array(row["starts"]), np.array(row["ends"]), np.array(row["loss_mask"]))
        assert learnt == [text for role, text in chat.read_turns(row["formatted"]) if role == "assistant" and text]


def test_conversations_are_handed_on_in_bounded_pieces(tokenizers_dir):
    """Made-up conversations, all in one batch."""
    vocabulary = Path(f"{tokenizers_dir}/byte_bpe_50k.json").read_text(encoding="utf-8")
    tokenizer = chat.load_tokenizer(vocabulary)
    batch = pd.DataFrame({"_key": range(300), "turns": [
        [{"role": "user", "text": f"question {k}"}, {"role": "assistant", "text": "word " * (k % 40)}] for k in range(300)]})
    whole = pd.concat(chat.encode_turns(iter([batch]), tokenizer, piece=10**9), ignore_index=True)
    pieces = list(chat.encode_turns(iter([batch]), tokenizer, piece=500))
    longest = whole["ids"].map(len).max()
    assert len(pieces) > 10 and all(piece["ids"].map(len).sum() < 500 + longest for piece in pieces)
    joined = pd.concat(pieces, ignore_index=True)
    assert joined["_key"].tolist() == list(range(300)) and joined["formatted"].equals(whole["formatted"])
    assert all(np.array_equal(a, b) for name in ("ids", "starts", "ends", "loss_mask") for a, b in zip(joined[name], whole[name]))
