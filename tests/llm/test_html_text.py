from viewlake.llm.html_text import aligned, blocks_of, extract_text, tree_of

SCHEMA = "page_id long, url string, html string, host string"


def page(k, body, menu="Home"):
    """An invented page of one host: the same menu and footer around a changing body."""
    return (k, f"https://User@News.example.com:80/{k}?q=/x", f"""<!DOCTYPE html><html><head><title>T{k}</title><script>if (a < b) "<p>";</script></head>
        <body class='home'><ul><li>{menu}<li>About</ul><div class="side-ad">Buy {k}</div><div id=main-text>{body}</div>
        <p>All rights reserved</p><footer>{k} c</footer></body></html>""", "x")


def texts(spark, rows):
    return {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_varying_region_is_the_article(spark):
    body = lambda k: f"<h1>Title&nbsp;{k} &amp; more</h1><p>First <b>bold</b>\n  line {k}<br>goes on<p>Second&#33; {k}" + "x" * 40
    rows = [page(k, body(k) + '<div class="comments"><p>I disagree</div>') for k in range(8)]
    got = texts(spark, rows)
    assert got == {k: f"Title {k} & more\nFirst bold line {k} goes on\nSecond! {k}" + "x" * 40 for k in range(8)}


def test_headings_leads_and_last_sections_stay(spark):
    body = lambda k: f"<div class=top><h1>Title {k}</h1></div><div class=lead>Lead {k}</div><div class=body><p>{f'word{k} ' * 90}</div><section>End {k}</section>"
    for around in ("article", "main", "div"):
        rows = [(k, "http://a.example/", f"<body><div class=x>Site</div><{around}>{body(k)}</{around}></body>", None) for k in range(8)]
        assert texts(spark, rows) == {k: f"Title {k}\nLead {k}\n{' '.join([f'word{k}'] * 90)}\nEnd {k}" for k in range(8)}


def test_wrappers_named_like_furniture_hide_no_article(spark):
    body = lambda k: (f"<div class=sidebar>Latest {k} news</div><div class=post><h1>Title {k}</h1><p>{f'word{k} ' * 40}</p></div>"
                      f"<div class='comments'><p>{f'No{k}! ' * (90 if k == 3 else 5)}</p></div><form class=search>Find {k}</form>")
    for n, around in enumerate(("form id='aspnetForm'", "div class='layout has-sidebar'", "div class='no-comments'", "div class='layout'")):
        html = lambda k: f"<body><nav>Menu {k}</nav><{around}><div class='page modal-open'>{body(k)}</div></{around.split()[0]}><footer>{k}</footer></body>"
        rows = [(k, f"http://h{n}.example/{k}", html(k), None) for k in range(5)]
        assert texts(spark, rows) == {k: f"Title {k}\n{' '.join([f'word{k}'] * 40)}" for k in range(5)}, around


def test_equal_pages_keep_their_text(spark):
    article = "<html><body><nav>Menu</nav><article><header><h1>Head</h1></header><p>Text<aside>Side</aside></p>tail</article><footer>f</footer>"
    assert texts(spark, [(k, "http://a.example/", article, None) for k in range(40)]) == dict.fromkeys(range(40), "Head\nText\ntail")


def test_constant_parts_of_the_article_stay(spark):
    page = lambda k, more: f"<body><div>Site</div><article><h1>Title {k}</h1><h2>Ingredients</h2><p>Text {k}</p>{more}</article></body>"
    rows = [(k, "http://a.example/", page(max(k, 40), "<table><tr><td>Table</table>" if k <= 40 else ""), None) for k in range(60)]
    assert texts(spark, rows) == {k: f"Title {max(k, 40)}\nIngredients\nText {max(k, 40)}" + "\nTable" * (k <= 40) for k in range(60)}


def test_odd_pages(spark):
    rows = [(1, None, None, None), (2, "no url", "", None), (3, "http://a.example", "plain & simple <", None), (4, "http://b.example", "<p>cut <a href='x", None),
            (5, "http://c.example", "<div>" * 3000 + "deep", None), (6, "http://d.example", "<!-- open <p>x", None), (None, None, "<script>x", None)]
    assert texts(spark, rows) == {1: "", 2: "", 3: "plain & simple <", 4: "cut", 5: "deep", 6: "", None: ""}
    out = extract_text(spark.createDataFrame(rows, SCHEMA))
    assert out.columns == ["page_id", "url", "html", "host", "text"] and out.limit(0).count() == 0


def test_icons_hide_no_text():
    text = lambda html: [t for _, t in blocks_of(html)]
    assert text("<ul><li><svg class='icon'/>Menu</ul><p>One<math/> two<p><svg><svg><text>a</text></svg><text>b</text></svg>Three") == ["Menu", "One two", "Three"]
    assert text("<p><svg class=icon><p>One<button><p>Two<svg><text>a</text></svg>") == ["One", "Two"]
    assert text("<p>One<style>p {}<p>Two") == ["One"]


def test_tree_matching_keeps_order():
    a, b = tree_of(["/x/p", "/x/q", "/y", "/z"]), tree_of(["/z", "/x/q", "/x/r", "/y"])
    assert aligned(a, b) == (3, ["/x", "/x/q", "/y"])
