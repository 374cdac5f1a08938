from lectern.llm.main_text import main_text, read_blocks
from tests.llm.rows import prose

PAGES = "page_id long, url string, html string, text string, cut string"


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "", "") for i, u, h in rows], PAGES)


def test_blocks_of_careless_markup():
    page = read_blocks('<p>a &amp; b<br>c<p><b>d</b>e <i>f\n g</i><ul><li>x<li>y</ul><script>var t="</p>";</script>'
                       '<div class="ad">buy <span>now</span></div>tail<!-- no --><p hidden>secret</p><svg><text>no</text></svg>')
    assert [t for _, t in page.blocks] == ["a & b c", "de f g", "x", "y", "buy now", "tail"]
    assert page.blocks[4][0] == "/div.ad"
    assert read_blocks("</p></div>&lt;x&gt;<").blocks == [("", "<x><")]


def test_a_head_without_end_tag():
    for begin in ("<body>", "<p>", "<body><noscript>no</noscript>", ""):
        page = read_blocks(f"<html><head><meta charset=x><title>t</title><noscript><div>no</div></noscript>{begin}some text")
        assert [t for _, t in page.blocks] == ["some text"]


def test_cuts_what_a_site_repeats_without_being_told(spark):
    def html(i):
        return (f"<html><body><div><p>All rights are with us, ask first.</p></div><div><span>{prose(i, 30)}</span></div>"
                f"<nav><a>Home</a></nav><section class='comments'><p>{prose(i + 900, 9)}</p></section>"
                f"<article><h1>{prose(i + 50, 4)}</h1><p>{prose(i + 100, 40)}<p>{prose(i + 200, 20)}</article></body>")
    got = {r.page_id: r for r in main_text(pages(spark, [(i, f"http://a.example/{i}", html(i)) for i in range(40)])).collect()}
    for i in range(40):
        want = " ".join((prose(i, 30), prose(i + 50, 4), prose(i + 100, 40), prose(i + 200, 20)))
        # the site repeats its legal line and its plain blocks stand beside it
        assert got[i].text.endswith(want.split(" ", 30)[-1]) and "Home" not in got[i].text
        assert prose(i + 900, 9) not in got[i].text and got[i].n_chars == len(got[i].text)


def test_copies_of_a_page_are_no_boilerplate(spark):
    def html(i):
        return "<html><body><article>" + "".join(f"<p>{prose(100 * i + k, 30)}</p>" for k in range(10)) + "</article></body>"
    rows = [(i, f"http://a.example/{i}", html(max(0, i - 299))) for i in range(330)]
    got = {r.page_id: r.text for r in main_text(pages(spark, rows)).collect()}
    assert all(got[i] == " ".join(prose(100 * max(0, i - 299) + k, 30) for k in range(10)) for i in range(330))


def test_a_name_does_not_decide_alone(spark):
    around = ["<body class='no-sidebar'>{}</body>", "<body><div class='search-open'>{}</div></body>",
              "<body><form id='page'>{}</form></body>",
              "<body><article><header><h1>{}</h1></header>{}</article></body>"]
    rows, want = [], {}
    for i in range(40):
        title, text = prose(i, 4), prose(100 + i, 80)
        menu = "<nav>" + "".join(f"<li>{prose(1000 * i + k, 1)}</li>" for k in range(40)) + "</nav>"
        form = around[i % 4]
        inner = f"{menu}<p>{text}</p><div class='comments'>{prose(200 + i, 9)}</div>"
        rows.append((i, f"http://{i % 4}.example/{i}", form.format(title, inner) if i % 4 == 3 else
                     form.format(f"<h1>{title}</h1>{inner}")))
        want[i] = f"{title} {text}"
    assert {r.page_id: r.text for r in main_text(pages(spark, rows)).collect()} == want


def test_comments_longer_than_the_article(spark):
    """Three comments of 40 words under an article of 50, in four made-up page forms."""
    said = "<div class='{}'>{}</div>"
    forms = ["<body><article><p>{0}</p></article>{1}</body>", "<body><article><p>{0}</p>{1}</article></body>",
             "<body class='comments-open'><form id='page'><h1>{2}</h1><p>{0}</p>{1}</form></body>",
             "<body><div><h1>{2}</h1><p>{0}</p></div>{1}</body>"]
    rows, want = [], {}
    for i in range(160):
        comments = "".join(f"<article class='comment'><div class='content'><p>{prose(1000 + 3 * i + k, 40)}</p></div></article>"
                           for k in range(3))
        text, title = prose(i, 50), prose(500 + i, 3)
        rows.append((i, f"http://{i % 4}.example/{i}", forms[i % 4].format(text, said.format("comments", comments), title)))
        want[i] = f"{title} {text}" if i % 4 > 1 else text
    assert {r.page_id: r.text for r in main_text(pages(spark, rows)).collect()} == want


def test_odd_rows_and_empty_tables(spark):
    article = f"<article><p>{prose(1, 20)}</p></article>"
    rows = [(1, None, article), (2, "http://a.example/", None), (3, "no url", ""), (4, "http://b.example", article),
            (4, "http://b.example", article), (None, "http://b.example", "<div>" * 3000 + "deep"), (5, "x://", "plain " * 50000)]
    got = main_text(pages(spark, rows)).collect()
    assert len(got) == len(rows)
    text = {r.page_id: r.text for r in got}
    assert text[1] == text[4] == prose(1, 20) and text[2] == text[3] == "" and text[None] == "deep"
    assert text[5] == ("plain " * 50000).strip()
    assert main_text(pages(spark, rows).limit(0)).count() == 0
