"""Main text of made-up pages, by markup and by the site's tree."""

import pytest

from breakline.llm.page_text import Page, extract_text

SCHEMA = "page_id long, url string, html string, text string"

MARKED = {
    "<article><h1>A &amp; B</h1><p>one\n two<br>three<p>fo<b>ur</b></article><footer>f</footer>": "A & B\none two three\nfour",
    "<html><head><title>t</title><body class='has-sidebar'><nav>n</nav><main><p>x</main>": "x",
    "<p>a < b</p><script>var s = '<p>no</p>'</script><style>p{}</style><!-- <p>no -->c": "a < b\nc",
    "<div class='site header-fixed'><article>in<aside>no</aside> side<form>no</form></article></div>": "in\nside",
    "<article><p>text<span class='ad'>no</span> more</p><div id='comments'><article>no</article></div></article>": "text more",
    "<ul><li>one<li>two<ul><li>three</ul><li>four</ul><table><tr><td>5<td>6<tr><td>7</table>": "one\ntwo\nthree\nfour\n5\n6\n7",
    "<div role=main><a title='a > b' href=x>li</a>nk</div><div>no</div>": "link",
    "<form><h1>whole page in a form</h1><nav>no</nav></form>": "whole page in a form",
    "<p>cut off <b": "cut off",
    "<p>never closed<!-- no <p>no": "never closed",
    "<nav>only a menu</nav>": "",
    "&lt;p&gt; &#233;&nbsp;&am &copy": "<p> é &am ©",
    "": "",
}


@pytest.mark.parametrize("source", MARKED)
def test_markup(source):
    assert Page(source).text({}) == MARKED[source]


def test_deep_and_unclosed_markup_takes_one_pass():
    deep = 100_000
    assert Page("<div class=a>" * deep + "x" + "</div>" * deep).text({1: (0.0, 0.0)}) == "x"
    assert Page("<script>" * deep).text({}) == ""
    assert Page('<a href="' * deep).text({}).startswith("<a") is False


def site_page(k: int) -> str:
    """A page without telling markup: two boxes that every page has, and a text of its own."""
    story = "".join(f"<p>story {k} part {i}</p>" + "<h2>more</h2>" * (i % 2) for i in range(2 + k % 5))
    return f"<div class=q1><p>Best site ever</p></div><div class=q2>{story}</div><div class=q3><ul><li>Start</li><li>Shop</li></ul></div>"


def test_repeated_branches_of_a_site_go(spark):
    rows = [(k, f"https://Site.example/{k}", site_page(k), "x") for k in range(40)]
    rows += [(100, "https://other.example/", site_page(100), "x"), (101, None, site_page(101), "x")]
    marked = "<nav>n</nav><article><p>same everywhere</p></article>"
    rows += [(200 + k, "http://site.example:80/copy", marked, "x") for k in range(30)]
    rows += [(300, "https://site.example/", None, None), (301, "no url", "", None), rows[0]]
    got = [tuple(r) for r in extract_text(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()]
    text = {page_id: text for page_id, _, text in got}
    assert len(got) == len(rows)
    for k in range(40):
        assert text[k].split("\n")[0] == f"story {k} part 0"
        assert "Best site" not in text[k] and "Shop" not in text[k]
    assert text[100].startswith("Best site ever\nstory") and text[101].endswith("Start\nShop")
    assert {text[200 + k] for k in range(30)} == {"same everywhere"}
    assert text[300] == text[301] == ""


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], SCHEMA)).count() == 0
