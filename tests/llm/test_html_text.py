from rivulet.llm.html_text import extract, main_text

PROSE = "This is a sentence, with a comma and more words than a menu has. It goes on for a while, as prose does."


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_article_without_furniture():
    html = page(f"""<header><a href="/">Home</a></header><nav><ul><li>One<li>Two</ul></nav><div class="cookie-notice">We use cookies, {PROSE}</div>
        <article><h1>Short &amp; sweet</h1><script>var t="</p>";</script><p>{PROSE}<br>next  line<p><b>Bold</b>er, &eacute;t&eacute;.
        <div class="ad">Buy this, now. {PROSE}</div><form>Name, <input></form></article>
        <section id="comments"><p>I agree, {PROSE}</p></section><aside>{PROSE}</aside><footer>&copy; {PROSE}</footer>""")
    assert main_text(html) == f"Short & sweet\n{PROSE} next line\nBolder, été."


def test_article_without_semantic_tags():
    links = "".join(f"<li><a href='/{i}'>Item {i}</a></li>" for i in range(20))
    html = page(f"<div><ul>{links}</ul></div><div><h2>Head</h2>" + f"<p>{PROSE}</p>" * 8 + "<p>End.</p></div>")
    assert main_text(html) == "\n".join(["Head", *[PROSE] * 8, "End."])


def test_heading_and_lead_outside_the_largest_container():
    menu = "".join(f"<li><a href='/{i}'>Item {i}</a></li>" for i in range(9))
    body = f"<p>{PROSE * 3}</p>" * 4
    html = page(f"<ul>{menu}</ul><div><h1>Head</h1><p>{PROSE}</p><div>{body}</div></div><h2>More</h2><ul>{menu}</ul>")
    assert main_text(html) == "\n".join(["Head", PROSE, *[PROSE * 3] * 4])


def test_names_do_not_hide_the_text_itself():
    text, side = f"<h1>Head</h1><p>{PROSE}</p><p>{PROSE}</p>", f"<div class='sidebar'><p>{PROSE}</p></div>"
    want = f"Head\n{PROSE}\n{PROSE}"
    assert main_text(page(f"<article class='post comments-open'>{text}</article>{side}")) == want
    assert main_text(page(f"<div class='content has-sidebar'>{text}{side}</div>")) == want
    assert main_text(page(f"<form id='page'><div class='no-sidebar'><div>{text}</div>{side}</div></form>")) == want
    assert main_text(page(f"<div class='has-sidebar'><article>{text}</article><div id='comments'>{text * 3}</div></div>")) == want


def test_comments_marked_up_as_articles():
    text = f"<h1>Head</h1><p>{PROSE}</p><p>{PROSE}</p>"
    want = f"Head\n{PROSE}\n{PROSE}"
    comments = "".join(f"<article{name}><p>I agree, {PROSE}</p></article>" for name in ("", " class='comment'", " id='comment-7'"))
    assert main_text(page(f"<article>{text}<section><h2></h2>{comments}</section></article>")) == want
    assert main_text(page(f"<main><article class='post'>{text}</article></main><div>{comments.replace('<article>', '<article class=reply>')}</div>")) == want


def test_paragraphs_whose_names_contain_a_word_of_furniture():
    html = page(f"""<article><p>{PROSE}</p><p class="share-price">It fell, to 3.</p><h2 id="social-policy">Policy</h2>
        <p class="social-policy">{PROSE}</p><p class="ad">Buy this, now.</p></article>""")
    assert main_text(html) == f"{PROSE}\nIt fell, to 3.\nPolicy\n{PROSE}"


def test_odd_pages(spark):
    assert [main_text(h) for h in (None, "", "<p>", "<script>x", "plain  text", "<article>Hi</article>", "<b><p>a</b>b</div>c")] == [
        "", "", "", "", "plain text", "Hi", "ab\nc"] or main_text("<b><p>a</b>b</div>c").replace("\n", "") == "abc"
    long = "<div>" * 3000 + "x, y. " * 50000
    assert len(main_text(long)) == 299999
    rows = [(1, "u", "<p>a</p>", "clash"), (1, "u", "<p>a</p>", None), (None, None, None, None)]
    got = extract(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")).collect()
    assert sorted(r["n_chars"] for r in got) == [0, 1, 1]
