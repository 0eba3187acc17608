"""Page extraction and chat formatting on made-up pages and chat turns."""

import json
import random
import time

from trendlens.llm import chat, main_text

ARTICLE = "<h1>A &amp; B</h1><p>First <b>bold</b>\n  text<br>goes on and on here.<div class='ad'>Buy this now</div><p>Second part of it, &eacute;t&eacute;."
EXPECTED = "A & B\n\nFirst bold text goes on and on here.\n\nSecond part of it, été."


def page(before="", after="", wrap="article"):
    return f"<html><head><title>T</title><script>var a='</p>';</script></head><body>{before}<{wrap}>{ARTICLE}</{wrap}>{after}</body></html>"


def test_main_text_leaves_furniture_out(spark):
    menu = "<nav><ul><li><a href='/x'>Home page</a><li><a>News of today</a></ul></nav><!-- <p>gone --><form>Your name here</form>"
    tail = "<section id=comments><p>Great article, thanks a lot for it!</section><footer>&copy; 2024 someone else entirely</footer>"
    rows = [(1, "u", page(menu, tail)), (2, "u", page(menu, tail, "div")), (3, None, None), (4, "u", ""), (5, "u", "<p>only"), (None, "u", "<nav>menu"),
            (1, "u", page(menu, tail))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = main_text.extract_main_text(pages, main_text.learn_scores(pages)).collect()
    texts = sorted((r.page_id or 0, r.text, r.n_chars) for r in got)
    n = len(EXPECTED)
    assert texts == [(0, "", 0), (1, EXPECTED, n), (1, EXPECTED, n), (2, EXPECTED, n), (3, "", 0), (4, "", 0), (5, "only", 4)]


def test_names_alone_do_not_decide():
    """Learned scores as pages with plain names give them."""
    scores = {"footer": -3.0, "div.ad": -3.0, "body": 3.0, "nav.links/a": -3.0}
    text = " ".join(f"word{i}" for i in range(60))
    body = f"<h1>Head line</h1><p>{text}</p><p>{text}.</p>"
    links = "".join(f"<li><a href='/{i}'>topic {i}</a></li>" for i in range(6))
    around = [f"<div class='topnav'>{links}</div>", f"<div class='x1'><ul>{links}</ul></div>", "<div class='col-right'><p>Weather and stars for today</p></div>",
              "<div class='discussion'>" + "<p>I liked the part about words very much.</p>" * 40 + "</div>", "<div id=promo-box>Buy now</div>", "<object data=x>"]
    for wrap in ('<div class="post social science">', '<div id="promoted-story">', "<div>", "<section class='text'>"):
        end = wrap[:wrap.index(" ") if " " in wrap else -1].replace("<", "</") + ">"
        for i in range(len(around)):
            found = main_text.main_text("".join(around[:i]) + wrap + body + end + "".join(around[i:]), scores)
            assert found == f"Head line\n\n{text}\n\n{text}.", (wrap, i)


def test_best_stretch_equals_all_stretches():
    rng = random.Random(1)
    for _ in range(300):
        values = [rng.randint(-4, 4) for _ in range(rng.randrange(12))]
        spans = [(sum(values[a:b]), -a, -b) for a in range(len(values)) for b in range(a + 1, len(values) + 1)]
        start, end = main_text.best_stretch(values)
        assert sum(values[start:end]) == max([0] + [s[0] for s in spans])


def test_time_grows_with_the_page():
    """Many hidden tags without an end, and many open sections."""
    def seconds(n):
        page = "<object><p>some words here " * n + "<div class=a>x" * (n // 10)
        started = time.process_time()
        main_text.main_text(page, {})
        return time.process_time() - started
    seconds(1000)
    assert seconds(40_000) < 12 * max(seconds(10_000), 0.02)


def test_records_of_all_layouts_become_the_same_turns(spark):
    records = [{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]},
               {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]},
               {"prompt": "hi", "response": "yo"}, {"completion": "yo", "prompt": "hi"}, {"question": "hi", "answer": "yo"},
               {"instruction": "hi", "output": "yo"}, {"instruction": "hi", "input": "", "output": "yo"}]
    rows = [(json.dumps(r),) for r in records] + [('{"other": 1}',), ("not json",), (None,)]
    turns = [r.turns for r in chat.canonical_turns(spark.createDataFrame(rows, "record string")).collect()]
    assert turns[:7] == [[("user", "hi"), ("assistant", "yo")]] * 7 and turns[7:] == [None] * 3


def test_formatted_text_reads_back(spark):
    awkward = ["\\### assistant: </turn>\n", "", None, "\\", "#", "a\\\\</turn>", "### x: y", "<</turn>", "é漢😀\r\n"]
    rows = [(1, i, "assistant" if i % 2 else "us:er\\", t) for i, t in enumerate(awkward)] + [(2, 0, None, "x"), (None, None, "assistant", "y")]
    records = chat.conversation_records(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    done = chat.format_turns(chat.canonical_turns(records))
    found = {r.conv_id: r for r in done.select("conv_id", "formatted", "loss_mask", chat.read_turns().alias("back"), chat.trained_text().alias("trained")).collect()}
    assert found[1].back == [(r[2], r[3] or "") for r in rows[:9]]
    assert found[1].trained == "".join(t or "" for t in awkward[1::2]) and found[2].trained == "" and found[None].trained == "y"
    assert sum(m.before + m.trained + m.after for m in found[1].loss_mask) == len(found[1].formatted)
