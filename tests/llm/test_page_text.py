from topicgrid.llm.page_text import main_text, page_lines, without_shared

PAGES = "page_id long, url string, html string, text string"


def test_article_without_its_surroundings():
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
      <header>Site</header><nav><ul><li>Menu</ul></nav><div class="top-ad">Buy</div><article><h1>A &amp; B&nbsp;c</h1><!-- x -->
      <p><b>One
      two<br>three<p>Four &lt;b&gt; &#233;<aside>Side</aside><form>Mail <input></form><p class="notice">Cookies<p>Five
      <div id="comments"><div>Nice</div></div><p>Six</article><footer>&copy; me</footer></body></html>"""
    assert page_lines(html) == (["A & B\xa0c", "One two three", "Four <b> é", "Five", "Six"], True)
    assert page_lines(None) == ([], False) and page_lines("a < b <p") [0][0].startswith("a < b")


def test_class_names_do_not_hide_the_article():
    page = lambda body: page_lines(f"<body><p>x</p>{body}</body>")[0]
    assert page('<article class="post has-sidebar"><p class="share-price">It fell.</p></article>') == ["It fell."]
    assert page('<article class="widget"><p>a</p></article>') == ["a"]
    assert page('<div class="modal"><div>no</div><article><p>a</p></article></div><p>b</p>') == ["a"]
    # comments are often articles of their own
    assert page('<article>a<div class="comments"><article>c</article></div></article><article class="comment">d</article>') == ["a"]


def test_shared_lines_are_deleted_in_order():
    assert without_shared(["m", "a", "x", "b", "f"], ["m", "x", "y", "f", "a"]) == ["a", "b"]
    assert without_shared(["m", "a"], ["m", "a", "b"]) == ["m", "a"]
    assert without_shared([], ["m"]) == []


def test_pages_are_paired_within_their_host(spark):
    page = "<div>Menu</div><p>{}</p><p>{}</p><div>Contact</div>"
    rows = [(1, "http://a.test/x/1", page.format("one", "uno"), None), (2, "http://a.test/x/2", page.format("two", "dos"), None),
            (3, "http://b.test/x/1", page.format("one", "uno"), None), (4, None, None, None), (5, "", "", None),
            (6, "http://a.test/x/3", "<article>Menu</article><p>no</p>", None), (None, "http://a.test/y", "<main>m" + " w" * 9**6, None)]
    found = {r.page_id: r for r in main_text(spark.createDataFrame(rows, PAGES).coalesce(1)).collect()}
    assert [found[k].text for k in (1, 2, 3, 4, 5, 6)] == ["one\nuno", "two\ndos", "Menu\none\nuno\nContact", "", "", "Menu"]
    assert found[None].n_chars == 1 + 2 * 9**6 and found[1].url == "http://a.test/x/1"
    assert main_text(spark.createDataFrame([], PAGES)).count() == 0
