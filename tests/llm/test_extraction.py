"""Main text of pages, on small pages made up for the tests."""

import itertools
import random

from ticklake.llm.extraction import ARTICLE, LAYOUT, OPEN, main_text, page_lines, shared_places

PAGES = "page_id long, url string, html string, text string, page string, host string"


def pages(spark, rows):
    """Pages with extra columns whose names the operator also uses."""
    return spark.createDataFrame([(i, url, html, "x", "y", "z") for i, url, html in rows], PAGES)


def longest(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        above = row[:]
        for j, y in enumerate(b):
            row[j + 1] = above[j] + 1 if x == y else max(above[j + 1], row[j])
    return row[-1]


def test_alignment_is_a_longest_common_subsequence():
    rng = random.Random(1)
    cases = [([], []), ([1], []), ([1, 1, 1], [1]), *[([rng.randrange(k) for _ in range(rng.randrange(90))], [rng.randrange(k) for _ in range(rng.randrange(90))])
                                                     for k in (2, 5, 40) for _ in range(40)]]
    for a, b in cases:
        found = shared_places(a, b)
        rest = iter(b)
        assert found == sorted(set(found)) and len(found) == longest(a, b) and all(a[i] in rest for i in found)


def test_lines_of_a_page():
    html = """<html class="no-menu"><head><title>T</title><style>p{}</style><script>var a = "<p>no</p>";</script></head><body>
    <div class="top-nav"><div>Home</div> News</div>loose<article><header><h1>A &amp; B</h1></header><p><b>one<br>two
    three <span class=ad>buy</span>four<p>five&nbsp; six<ul><li>a<li>b</ul><footer>tags</footer><section id="comments"><article>me too</article></section></article>
    <!-- <p>hidden</p> --><form>ask</form><p class="cookie-notice">ok?<p>after</body>"""
    assert page_lines(html) == [
        ("Home", LAYOUT), ("News", LAYOUT), ("loose", OPEN), ("A & B", ARTICLE), ("buy", LAYOUT), ("one two three four", ARTICLE), ("five six", ARTICLE),
        ("a", ARTICLE), ("b", ARTICLE), ("tags", LAYOUT), ("me too", LAYOUT), ("ask", LAYOUT), ("ok?", LAYOUT), ("after", OPEN)]
    assert page_lines(None) == page_lines("") == page_lines("<!-- <p>x") == page_lines("<script>x") == []


def test_broken_and_long_pages():
    assert page_lines('1 < 2 <p class=x">a</p><a title=">">b</a> &amp;amp; &copy <b') == [("1 < 2", OPEN), ("a", OPEN), ("b &amp; ©", OPEN)]
    for piece in ("<p>", "<div class=ad>", "<", "a&", "<!--", "<a ", '<a b="', "</script ", "<script>", "x "):
        assert len(page_lines(piece * 100_000)) <= 1


def test_lines_shared_with_the_nearest_page_are_deleted(spark):
    def plain(*lines):
        return "".join(f"<div>{line}</div>" for line in lines)

    rows = [(1, "http://a.example/x/1", plain("Site", "first", "Imprint")), (2, "http://a.example/x/2?q", plain("Site", "second", "Imprint")),
            (3, "http://a.example/y/1", plain("Other", "third", "Imprint")), (4, "http://b.example/x/1", plain("Site", "fourth")),
            (5, "http://a.example/x/1", plain("Site", "first", "Imprint")), (6, None, plain("Site")), (7, "http://a.example/x/3", None), (8, "http://a.example/x/4", ""),
            (None, "http://c.example/1", "<p>Menu</p><article><p>same</p></article>"), (9, "http://c.example/2", "<p>Menu</p><article><p>same</p><nav>up</nav></article>"),
            (9, "http://c.example/2", "<p>Menu</p><article><p>same</p><nav>up</nav></article>")]
    for parts in (1, 7):
        got = main_text(pages(spark, rows).repartition(parts))
        assert got.columns == ["page_id", "url", "text", "n_chars"]
        texts = sorted((r.page_id or 0, r.text) for r in got.collect())
        assert texts == [(0, "same"), (1, "first"), (2, "second"), (3, "Other\nthird"), (4, "Site\nfourth"), (5, "first"), (6, "Site"), (7, ""), (8, ""), (9, "same"), (9, "same")]
    assert main_text(pages(spark, rows).limit(0)).collect() == []


def test_pages_of_one_host_find_neighbours_over_all_tasks(spark):
    rows = [(i, f"http://a.example/{i:03}", "".join(f"<p>{line}</p>" for line in (f"pair {i // 2}", f"own {i}"))) for i in range(100)]
    # ids from 000 to 099: only the last digit differs within a pair, and a pair's first page is nearer to its second than to any page before a new ten
    got = {r.page_id: r.text for r in main_text(pages(spark, rows).repartition(9)).collect()}
    for i, j in itertools.pairwise(range(0, 100, 10)):
        assert got[i] == f"own {i}" and got[i + 1].endswith(f"own {i + 1}")
