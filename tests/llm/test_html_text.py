from groupstats.llm.html_text import extract_main_text, read_page

# Invented page parts.
MENU = '<nav><a href="/">Home</a></nav><div class="box"><p>Our shop opens <b>daily</b></p></div>'


def test_blocks_and_character_references():
    html = ("<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body><header>Site</header>"
            "<article class='post ad'><h1>A &amp; B</h1><p><b>One\n  two<br>three<p>Four&nbsp;&lt;x&gt; <script>'</p>'</script>five"
            "<aside>no</aside><!-- <p>no --><ul><li>i1<li>i2</ul><section id=comments><p>no</section>"
            "<form><p>no</form></article><footer>no</footer>")
    assert read_page(html)[0] == ["A & B", "One two three", "Four <x> five", "i1", "i2"]
    assert read_page("<article><p>cut off &am")[0] == ["cut off &am"]
    assert read_page("<div>" * 5000 + "deep")[0] == ["deep"]


def test_templates_go_and_articles_stay(spark):
    rows = [(i, f"http://h.com/{i}", f"<body>{MENU}<div><p>Own text {i}</p></div></body>") for i in range(12)]
    rows += [(20 + i, f"http://copies.com/{i}", f"<body>{MENU}<article><p>Copied on every page</p></article>") for i in range(12)]
    rows += [(40, None, None), (41, "x", ""), (42, "http://one.com", f"<body>{MENU}"), (40, None, None)]
    pages = spark.createDataFrame([r + ("t",) for r in rows], "page_id long, url string, html string, text string")
    got = extract_main_text(pages).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows)
    assert all(texts[i] == f"Own text {i}" and texts[20 + i] == "Copied on every page" for i in range(12))
    assert texts[40] == texts[41] == "" and texts[42] == "Our shop opens daily"
    assert all(r.n_chars == len(r.text) for r in got)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_copied_articles_keep_their_containers(spark):
    # Invented articles, each on all pages of its host.
    parts = {"div": "<div><p>In a div</p></div>", "list": "<ul><li>First<li>Second</ul>",
             "table": "<table><tr><td>Cell</td></tr></table>", "figure": "<section><figure>Drawn</figure></section>"}
    shapes = {"article": "{}<article><h1>Title</h1>{}</article>", "main": "{}<main><h1>Title</h1>{}</main>",
              "wrapped": "<div>{}<article><h1>Title</h1>{}</article></div>"}
    rows = [(f"{shape}-{part}", f"http://{shape}-{part}.com/{i}", shapes[shape].format(MENU, parts[part]))
            for shape in shapes for part in parts for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id string, url string, html string")
    want = {"div": "In a div", "list": "First\n\nSecond", "table": "Cell", "figure": "Drawn"}
    assert {(r.page_id, r.text) for r in extract_main_text(pages).collect()} == {
        (f"{shape}-{part}", f"Title\n\n{want[part]}") for shape in shapes for part in parts}


def test_names_of_article_parts_do_not_remove_them():
    # Invented pages.
    kept = ('<h2 id="search">Search</h2><section id="login"><p>Log in</p></section><p class="notice-period">A month</p>'
            '<table class="search-results"><tr><td>Cell</table><p data-id="ad">Data</p>')
    gone = ('<article class="comment"><p>no</p></article><div class="ad-slot x1">no</div><div class="cookie-notice">no</div>'
            '<ul id="comment-list"><li>no</ul><p class="wide notice">no</p>')
    assert read_page(f"<article>{kept}{gone}</article>")[0] == ["Search", "Log in", "A month", "Cell", "Data"]
    assert read_page('<article><p>Text</article><article class="comment"><p>no</article>')[0] == ["Text"]


def test_buttons_leave_no_text():
    assert read_page("<article><p>One <button type=submit>Send <b>now</b></button>two</p><p>Three</p></article>")[0] == [
        "One two", "Three"]
    assert read_page("<p>One <button>never closed<p>Two")[0] == ["One", "Two"]
    assert read_page("<div>One<button><div>no</div>no</button> two</div>")[0] == ["One", "two"]


def test_small_articles_beside_the_main_text_are_teasers():
    main = "<p>The main text of the page</p>" * 4
    assert read_page(f"<div>{main}</div><article><a>Read on</a></article>")[0] == ["The main text of the page"] * 4
    assert read_page(f"<div><p>Short</p></div><article>{main}</article>")[0] == ["The main text of the page"] * 4


def test_copies_of_a_page_without_an_article_keep_their_text(spark):
    rows = [(i, f"http://h.com/{i}?print", "<nav>no</nav><div><p>One page</p><p>seen six times</p></div>") for i in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.text for r in extract_main_text(pages).collect()} == {"One page\n\nseen six times"}
