"""Main text of made-up pages with several templates and broken markup."""

from roomlens.llm import wrappers


def page(i, body):
    return (f'<!DOCTYPE html><html><head><title>T{i}</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href=/>Home {i}</a></li>'
            f'</ul></nav><!-- <p>no</p> --><div class="ad">Buy {i}</div>{body}<div id="comments"><p>Nice {i}</p></div><form><p>Mail</p></form><aside>See {i}</aside><footer>&copy; x {i}')


def test_articles_and_broken_markup():
    body = '<article><header><h1>A &amp; B&nbsp;&eacute;</h1></header><p><b>One\n two.<br><p>Three <i>four</i>, five<ul><li>x<li>y</ul>tail<section class="comment"><p>no</p></section></article>'
    assert wrappers.extract(page(1, body), wrappers.induce([page(1, body)])) == "A & B é\nOne two.\nThree four, five\nx\ny\ntail"
    assert wrappers.extract(None, None) == wrappers.extract("", None) == wrappers.extract("<p></p>", None) == ""
    assert wrappers.extract("plain &lt;text", None) == "plain <text"
    assert wrappers.extract("<div>" * 3000 + "deep", None) == "deep"


def test_layout_named_like_a_sidebar_keeps_its_content():
    text = lambda html: wrappers.extract(html, None)
    assert text('<div class="content-sidebar-wrap"><main><p>One</main><div class="sidebar">no</div></div>') == "One"
    assert text('<div class="has-sidebar"><p>One two three</p><div class="ad">no</div></div><div id="share">no</div>') == "One two three"
    assert text('<article class="post category-social"><p>One</article><div id="comments"><article class="comment">long, long answer</article></div>') == "One"
    assert text('<article><p>One</article><div class="ad">more text than the article has</div>') == "One"


def test_head_ends_where_the_body_begins():
    for rest in ("<body><p>One", "<p>One", "One", "<span>One</span>"):
        assert wrappers.extract("<html><head><title>T</title><script>x</script>" + rest, None) == "One"


def test_hidden_parts_stay_hidden_at_any_depth():
    deep = "<div>" * 150 + "<script>no</script><nav>no</nav><p>One</p><div class=ad>no</div><footer>no</footer>"
    assert wrappers.extract("<article>" + deep, None) == "One"


def test_constant_nodes_are_template():
    bodies = [f"<div class=x><p>Welcome to our pages</p><div class=y><h2>Title {i}</h2>" + "".join(f"<p>Text {i} {k} " + "word " * 20 + "</p>" for k in range(i % 4 + 1)) + "</div><p>All rights reserved</p></div>" for i in range(12)]
    pages = [page(i, b) for i, b in enumerate(bodies)]
    wrapper = wrappers.induce(pages)
    for i, p in enumerate(pages):
        assert wrappers.extract(p, wrapper).split("\n") == [f"Title {i}"] + [f"Text {i} {k} " + " ".join(["word"] * 20) for k in range(i % 4 + 1)]


def test_pages_inside_one_form():
    assert wrappers.extract('<body><form id="all"><div class="menu">no</div><div><h1>Title</h1><p>One two three</p><button>no</button></div></form>', None) == "Title\nOne two three"


def test_only_template_is_removed():
    body = lambda i: f"<div><p>Read us daily</p><h1>Title {i}</h1></div><div class=x><p>" + f"text{i} " * 200 + "</p></div>"
    for n in (2, 5, 12):  # whatever the number of pages
        wrapper = wrappers.induce([body(i) for i in range(n)])
        assert wrappers.extract(body(1), wrapper) == "Title 1\n" + " ".join(["text1"] * 200)
    named = [f"<div><p>Read us daily</p><h1>Title {i}</h1></div><article><p>Shared.</p><p>" + f"text{i} " * 9 + "</p></article>" for i in range(3)]
    assert wrappers.extract(named[2], wrappers.induce(named)) == "Title 2\nShared.\n" + " ".join(["text2"] * 9)


def test_copies_of_an_article_are_no_template():
    copies = [f"<div><p>{'same words ' * 30}</p><p>Seen {i} times</p></div>" for i in range(12)]
    assert wrappers.extract(copies[3], wrappers.induce(copies)) == " ".join(["same words"] * 30) + "\nSeen 3 times"


def test_tree_matching_counts_nodes():
    tree = lambda *texts: wrappers.as_tree([(("div", "p"), t) for t in texts])
    assert wrappers.match_trees(tree("a", "b"), tree("a", "b")) == 1 + 1 + 2 * 3
    assert wrappers.match_trees(tree("a", "b", "c"), tree("a", "c")) == 1 + 1 + 2 * 3
    assert wrappers.match_trees(tree("a"), ["", None, []]) == 1


def test_all_pages_of_a_table(spark, small):
    pages = small("pages")
    rows = wrappers.main_texts(pages).collect()
    assert len(rows) == pages.count()
    for r in rows:  # these pages keep their text in one article element
        article = r.page["html"].partition("<article>")[2].partition("</article>")[0]
        assert r.text.replace("\n", "").replace(" ", "") == "".join(t for _, t in wrappers.read_blocks(article)).replace(" ", "")
        assert r.text.count("\n") >= article.count("<p>") - 1
    odd = spark.createDataFrame([(1, None, None), (2, "http://a/x", ""), (3, None, "<p>x"), (3, None, "<p>x")], "text long, url string, html string")
    assert sorted((r.page["text"], r.text) for r in wrappers.main_texts(odd).collect()) == [(1, ""), (2, ""), (3, "x"), (3, "x")]
    assert wrappers.main_texts(odd.limit(0)).count() == 0
