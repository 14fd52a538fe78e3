"""Main texts of made-up pages in several layouts."""

from itertools import combinations, product

import pytest

from creditlake.llm.queries import page_texts
from creditlake.llm.trees import Page, equal_texts
from creditlake.llm.wrappers import main_texts

SCHEMA = "page_id long, url string, html string"

ARTICLE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><article>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li>Home<li>More</ul></nav><div class="cookie-notice">We use cookies</div>
<article class="post tag-advertising"><header><h1>A &amp; B&nbsp;&lt;C&gt;</h1></header><p>One <b>two
  <i>three</b></i><br>four<p>Five<span class="ad">Buy!</span> six<!-- <p>hidden</p> --><div class=share>Share</div>
<ul><li>x<li>y &euro; &#8364; &bogus;</ul><table><tr><td>1<td>2</table><form>Mail <input></form><p>last</article>
<section id="comments"><article class="comment">Nice!</article></section><aside>Other</aside><footer>&copy; Site</footer>"""
ARTICLE_TEXT = "A & B <C>\nOne two three four\nFive six\nx\ny € € &bogus;\n1\n2\nlast"


def texts(spark, rows):
    return {row["page_id"]: (row["text"], row["n_chars"]) for row in main_texts(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_marked_article(spark):
    long_text = "word " * 300_000
    rows = [
        (1, "http://a.example/1", ARTICLE), (2, None, None), (3, "", ""), (4, "http://a.example/4", "plain  text\n only"),
        (5, "http://a.example/5", "<p>unclosed <a href='x>y <b"), (6, "not a url", f"<main>{long_text}</main>"),
        (7, "http://a.example/7", "<nav>only a menu</nav>"), (8, None, "<div>" * 3000 + "deep" + "</div>" * 3000),
    ]
    found = texts(spark, rows)
    assert found[1] == (ARTICLE_TEXT, len(ARTICLE_TEXT))
    assert found[2] == found[3] == found[7] == ("", 0)
    assert found[4][0] == "plain text only"
    assert found[5][0].startswith("unclosed")
    assert found[6] == (long_text.strip(), 1_499_999)
    assert found[8][0] == "deep"


def site_page(number, paragraphs):
    """A page whose markup doesn't tell the article from the rest."""
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    return f"<div><div>Daily Example</div><div><h2>Title {number}</h2>{body}<p>Written by our staff.</p></div><div>All rights kept.</div></div>"


def test_template_is_what_pages_share(spark):
    """Texts that a site repeats go, and texts of copied articles or on small sites stay."""
    rows = [(n, f"http://big.example/{n}", site_page(n, [f"Story {n} part {k} is told here." for k in range(1 + n % 4)])) for n in range(12)]
    copies = [(n, f"http://copies.example/{n}", site_page(0, ["The same long story on every page of this site."])) for n in range(20, 30)]
    small = [(n, f"http://small.example/{n}", site_page(n, ["Short."])) for n in range(40, 43)]
    found = texts(spark, rows + copies + small)
    for n in range(12):
        assert found[n][0].split("\n") == [f"Title {n}", *[f"Story {n} part {k} is told here." for k in range(1 + n % 4)]]
    assert all("The same long story on every page of this site." in found[n][0] for n in range(20, 30))
    assert all(found[n][0] == f"Daily Example\nTitle {n}\nShort.\nWritten by our staff.\nAll rights kept." for n in range(40, 43))


def test_template_within_long_lists(spark):
    """A site's own texts go wherever they stand among many others, and all others stay."""
    rows, stories = [], {}
    for n in range(10):
        stories[n] = [f"Story {n} part {k} is told here." for k in range(60 + n)]
        rows.append((n, f"http://long.example/{n}", "".join(f"<p>{text}</p>" for text in [*stories[n][:30], "Read more on our site.", *stories[n][30:]])))
    found = texts(spark, rows)
    assert all(found[n][0].split("\n") == stories[n] for n in range(10))


def test_long_lists_are_aligned_whole():
    """Every third paragraph differs, and one page has a part of its own in the middle."""
    one = "".join(f"<p>{k}</p>" for k in range(5000))
    other = "".join(f"<p>{k if k % 3 else f'new {k}'}</p>" + "<h2>own</h2>" * (k == 2500) for k in range(5000))
    pairs = equal_texts(Page(one).tree, Page(other).tree)
    assert sorted(pairs) == [(k, k + (k > 2500)) for k in range(5000) if k % 3]


def test_alignment_matches_as_many_nodes_as_possible():
    """The equal texts are those of some best alignment of two lists of paragraphs, found by trying all."""
    for one, other in product(["abc", "bca", "aab", "cab", "b", ""], repeat=2):
        best = {}  # number of matched nodes: possible numbers of equal texts
        for size in range(min(len(one), len(other)) + 1):
            for rows, columns in product(combinations(one, size), combinations(other, size)):
                equal = sum(a == b for a, b in zip(rows, columns))
                best.setdefault(2 * size + equal, set()).add(equal)
        pairs = equal_texts(*[Page("".join(f"<p>{c}</p>" for c in letters)).tree for letters in (one, other)])
        assert len(pairs) in best[max(best)]
        assert all(one[a] == other[b] for a, b in pairs)


def test_empty_table(spark):
    assert main_texts(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_query_keeps_every_page(spark, tables, size):
    found = page_texts(spark, tables[size])
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert found.count() == spark.read.parquet(f"{tables[size]}/pages.parquet").count()
    assert found.where("n_chars != char_length(text) or text like '%<p>%'").isEmpty()
