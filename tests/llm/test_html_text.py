"""Main text of pages, and minimum cuts against all labellings."""

import html
import itertools
import random
import re
import time

import pytest

from marquee.llm.html_text import main_text, minimum_cut, page_texts, with_main_text


def test_cut_is_as_cheap_as_any_labelling():
    r = random.Random(1)
    for _ in range(200):
        n = r.randint(1, 7)
        source, sink = ([r.random() * 3 for _ in range(n)] for _ in range(2))
        edges = [(*r.sample(range(n), 2), r.random()) for _ in range(2 * n) if n > 1]
        cost = lambda keep: (sum(b if k else a for a, b, k in zip(source, sink, keep))
                             + sum(c for i, j, c in edges if keep[i] != keep[j]))
        best = min(map(cost, itertools.product([True, False], repeat=n)))
        assert cost(minimum_cut(source, sink, edges)) == pytest.approx(best)


PAGE = """<html><head><title>t</title><script>var a = "</p><p>no";</script><style>p{}</style></head>
<body><header>Site name</header><nav><a href="/">Home</a> <a href='/b>'>News</a></nav>
<div class="cookie-notice">We use cookies, a long text about them and your choices.</div>
<article><header><h1>A  title</h1></header><p><b>First&nbsp;line<br>goes &lt;on&gt; &amp;amp;<p>To.
<!-- <p>hidden --><ul><li>one</li><li>two</li></ul><form>Mail <input> <button>Send</button></form>
<section id="comments"><p>Reader says that this is a fine article, isn't it?</section>
<p>Last &eacute;</article><aside>More to read</aside><footer>&copy; 2023</footer>"""


def test_parts_of_a_page(spark):
    text = "A title\nFirst line goes <on> &amp;\nTo.\none\ntwo\nLast é"
    assert main_text(PAGE) == text
    plain = "<div>" + "<p>Some plain sentences, without any hint in the markup.</p>" * 3
    assert main_text(plain).count("\n") == 2
    rows = [(1, PAGE, "u"), (2, None, "u"), (2, "", None), (3, "<", "u"), (4, "<p " + "'x" * 20_000, "u"),
            (5, "<article>" + "<p>word" * 20_000, "u")]
    got = with_main_text(spark.createDataFrame(rows, "page_id int, html string, text string")).collect()
    assert [x.text for x in got][:3] == [text, "", ""] and got[5].text.count("word") == 20_000


def test_names_that_only_mention_other_parts():
    title, text = "A title", "Some sentences of the article, long enough to be told from a label."
    body = f"<h1>{title}</h1><p>{text}</p><p>{text}</p>"
    kept = "\n".join([title, text, text])
    for page in (f'<article class="post has-comments">{body}</article>',
                 f'<article class="comments" id=search>{body}</article>',
                 f'<html class="nav"><body class="has-sidebar sidebar">{body}</body></html>',
                 f'<body><div class="with-sidebar no-header" title="class=sidebar">{body}</div>',
                 f'<main id="search"><div data-id="menu" class="navy">{body}</div></main>'):
        assert main_text(page) == kept, page
    for header in ('header class="entry-header"', 'header class="header"', 'div class="site-header"'):
        head = f"<{header}><h1>{title}</h1></{header.split()[0]}>"
        assert main_text(f"<article>{head}<p>{text}</p><p>{text}</p></article>") == kept, header
    head = f'<header class="entry-header"><h1>{title}</h1></header>'
    assert main_text(f"<div>{head}<p>{text}</p><p>{text}</p></div>") == kept
    for name in ("sidebar", "site-header", "x related-posts", "cookie_notice", "widget-2", "comment-list"):
        assert main_text(f'{body}<div class="{name}"><p>{text} No.</p></div>') == kept, name
    reply = f'<li class="comment even"><article class="comment-body"><p>{text} No.</p></article></li>'
    assert main_text(f'<article>{body}</article><ol class="comment-list">{reply}</ol>') == kept


def test_adverts_comments_and_other_stories():
    text = "Some sentences of the article, long enough to be told from a label."
    for aside in ('<span class="ad">Buy now, really</span>', '<ins class="adsbygoogle">Buy <ins>more</ins></ins>',
                  '<div class="ad-container"><p>Buy this long and wonderful text, now.</p></div>',
                  '<div class="advertisement-wrapper">Buy this long text, now.</div>',
                  '<div class="user-comments"><p>I read this long text, and liked it.</p></div>',
                  '<div id="disqus_thread">I read this long text, and liked it.</div>',
                  f'<aside><article><h2>Other</h2><p>{text} No.</p></article></aside>',
                  '<span class="ad"><div>Buy this long text</div> now</span>'):
        for page in (f"<article><p>{text}</p>{aside}<p>{text}</p></article>", f"<div><p>{text}</p>{aside}<p>{text}</p></div>"):
            assert main_text(page) == f"{text}\n{text}", page
    assert main_text(f'<article><p>{text} <span class="ad">Buy</span> {text}</p></article>') == f"{text} {text}"


def test_unclear_blocks_go_with_their_surroundings(monkeypatch):
    text = "Some sentences of the article, long enough to be told from a label."
    links = "<ul><li><a href=a>First source</a></li><li><a href=b>Second</a></li></ul>"
    menu = "<div><ul><li><a href=a>Home</a></li><li><a href=b>News</a></li></ul></div>"
    page = f"{menu}<div><h1>Hi</h1><p>{text}</p><p>{text}</p><p>End.</p>{links}<p>Ah</p></div>{menu}<div>Hi</div>"
    assert main_text(page) == f"Hi\n{text}\n{text}\nEnd.\nFirst source\nSecond\nAh"
    for edge in ("NEAR", "SIBLING"):
        monkeypatch.setattr(f"marquee.llm.html_text.{edge}", 0.0)
    assert "Ah" not in main_text(page)


def test_time_grows_with_the_page():
    r = random.Random(2)
    block = lambda: r.choice(["<p>Hi</p>", "<li><a href=x>Some link</a></li>", "<div>A longer text of a block.</div>",
                              '<div class="ad">Buy this</div>', "<section>", "</section>", "<p>x</p>"])
    page = "".join(block() for _ in range(16_000))
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 2


def test_elements_without_an_end_hide_nothing():
    text = "Some sentences of the article, long enough to be told from a label."
    for tag in ('<svg class="icon"/>', "<svg/>", "<svg><title/><path d='M0'/></svg>", "<button>",
                "<select name=x>", "<object data=x>", "<iframe src='x'/>", "<noscript>", "<template>",
                "<svg><svg><text>No</text></svg><text>No</text></svg>", "<button>No</button>"):
        page = f"<article><p>{text}</p>{tag}<p>{text}</p><button>No</button><p>{text}</p></article>"
        assert main_text(page) == "\n".join([text] * 3), tag
    for tag in ("script", "style", "title", "textarea"):
        assert main_text(f"<article><p>{text}</p><{tag}><p>{text}</p></article>") == text, tag


def test_landed_pages_keep_their_article(spark, data_root):
    pages = {x.page_id: x.html for x in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()}
    got = page_texts(spark, f"{data_root}/sf0.01").collect()
    assert len(got) == len(pages)
    for x in got:
        body = re.search("<article>(.*?)(</article>|$)", pages[x.page_id] or "", re.S)[1]
        parts = re.split("</?(?:p|h1)>", re.sub("<br>", " ", re.sub("</?b>", "", body)))
        want = [" ".join(html.unescape(p).split()) for p in parts]
        assert x.text == "\n".join(p for p in want if p) and x.n_chars == len(x.text)
