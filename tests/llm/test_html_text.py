import numpy as np

from vigil.llm import html_text

MENU = "Home News Weather Sport Culture Travel Science Letters Archive Contact"


def test_marked_articles_are_kept_whole(spark):
    html = (
        '<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>'
        f"<nav><ul><li>{MENU}</li></ul></nav><div class='cookie-notice'>We use cookies</div><article><header><h1>A &amp; B</h1></header>"
        f"<p>One <b>bold</b>\n  word<br>next &eacute;&#33;<p>{MENU}</p><aside>See also</aside><form>Mail</form>"
        "<div class='ad'>Buy</div><p>Last &am</p></article><div id='comments'><p>First!</p></div><footer>&copy; 2024</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, "https://a.example/1", html), (2, "https://a.example/2", html)], "page_id long, url string, html string")
    want = f"A & B\nOne bold word next é!\n{MENU}\nLast &am"
    assert {(r.page_id, r.text, r.n_chars) for r in html_text.main_text(pages).collect()} == {(1, want, len(want)), (2, want, len(want))}


def test_head_ends_without_its_end_tag():
    head = "<!DOCTYPE html><html><head><title>T</title><noscript><img src=x></noscript><meta charset=utf-8><style>p{}</style>"
    for rest in ("<body><p>Story</p></body></html>", "<p>Story", "Story", "</head><body>Story"):
        assert html_text.blocks(head + rest) == [("Story", "open")]
    assert html_text.blocks("<title>T</title><p>Story") == [("Story", "open")]


def kept(html):
    return [text for text, kind in html_text.blocks(html) if kind != "chrome"]


def test_names_of_wrappers_do_not_hide_the_page():
    for page in (
        '<html class="nav"><body class="post no-sidebar search"><p>Story</p></body></html>',
        '<div class="content with-sidebar"><p>Story</p></div>',
        '<article class="post has-comments comments"><p>Story</p></article>',
        '<div class="content sidebar"><article><p>Story</p></article></div>',
        '<div class="search"><main><p>Story</p></main></div>',
        '<body><a>Top</a><form id="page"><nav>Menu</nav><div>Story of the day</div></form>',
        '<form><article>Story</article></form>',
    ):
        assert any(text.startswith("Story") for text in kept(page)), page
        assert "Menu" not in kept(page)
    assert kept('<article><div class="page-header">Title</div><div class="header">By me</div>Story</article>') == ["Title", "By me", "Story"]


def test_comments_and_teasers_stay_out():
    comment = '<div id="comments"><article class="comment">First, and longer than the story!</article></div>'
    assert kept(f"<article>Story</article>{comment}") == ["Story"]
    assert kept(f"<article>Story{comment}</article>") == ["Story"]
    assert kept('<div>A story in plain blocks</div><div class="sidebar"><article>Teaser</article></div><form>Mail</form>') == [
        "A story in plain blocks"]
    assert kept('<div>Story</div><aside><article>A teaser that is longer</article></aside><div class="cookie-notice">Ok</div>') == ["Story"]


def test_repeated_blocks_go_where_no_article_is_marked(spark):
    rows = [(i, f"http://b.example/{i}", f"<div>{MENU}</div><div>Only page {i} says that the bridge number {i} is closed.</div>"
             f"<div>Call us any time at the office by the old harbour gate.</div>") for i in range(6)]
    rows.append((9, "http://other.example/", f"<div>{MENU}</div>"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.main_text(pages).collect()}
    assert all(found[i] == f"Only page {i} says that the bridge number {i} is closed." for i in range(6))
    assert found[9] == MENU


def test_groups_of_a_large_host_do_not_change_the_result(spark):
    note = "Call us any time at the office by the old harbour gate."
    quoted = "The ferry to the island leaves at nine every morning in summer."
    rows = [(i, f"http://b.example/{i}", f"<div>{MENU}</div><div>Only page {i} says that the bridge number {i} is closed.</div>"
             + (f"<div>{note}</div>" if i in (3, 17) else "") + (f"<p>{quoted}</p>" if i == 5 else "")) for i in range(20)]
    rows += [(20, "http://b.example/20", f"<article>{quoted}</article>"), (21, "http://other.example/", f"<div>{note}</div>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    whole, dealt = ({r.page_id: r.text for r in html_text.main_text(pages, chars).collect()} for chars in (4_000_000, 150))
    assert dealt == whole and len(whole) == 22
    assert all(whole[i] == f"Only page {i} says that the bridge number {i} is closed." for i in range(20))
    assert whole[20] == quoted and whole[21] == note


def test_suffixes_equal_brute_force():
    rng = np.random.default_rng(3)
    for least in (1, 3, 8):
        tokens, pages = rng.integers(0, 3, 400), np.sort(rng.integers(0, 6, 400))
        want = np.zeros(400, dtype=bool)
        seen = {}
        for i in range(400 - least + 1):
            if pages[i] == pages[i + least - 1]:
                seen.setdefault(tuple(tokens[i : i + least]), []).append(i)
        for places in seen.values():
            if len({pages[i] for i in places}) > 1:
                for i in places:
                    want[i : i + least] = True
        assert (html_text.repeated_tokens(tokens, pages, least) == want).all()


def test_odd_rows_and_empty_table(spark):
    rows = [(1, None, None, "x"), (1, None, None, "x"), (None, "u", "", "x"), (3, "http://c.example", "<article><p>Unclosed", "x"),
            (4, "http://c.example", "<p>" + "word " * 200_000, "x"), (5, "", "no markup", "x"), (6, "http://c.example", "<![bad <a </x <!-- open", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = html_text.main_text(pages).collect()
    text = {r.page_id: r.text for r in found}
    assert len(found) == 7 and text[1] == text[None] == "" and text[3] == "Unclosed" and text[5] == "no markup"
    assert text[4] == ("word " * 200_000).strip()
    assert html_text.main_text(pages.limit(0)).collect() == []
