"""The pages in these tests are invented."""

from __future__ import annotations

from itertools import combinations

from lendscope.llm.page_content import extract_content
from lendscope.llm.page_tree import align_trees, parse_page, read_tree

SCHEMA = "page_id long, url string, html string, text string, host string, slots string, reference string"


def page(title: str, body: str) -> str:
    return f"""<!DOCTYPE html><html><head><title>{title}</title><style>p {{}}</style></head><body><header>The Site</header>
<nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav><div class="layout"><div class="story"><h1>{title}</h1>
<p class="tagline">Brought to you daily</p>{body}<form><label>Mail</label><button>Go</button></form></div>
<div class="side-bar sidebar">Most read</div><div class="comments"><p>Reader says no</p></div></div><script>var t = "</p>";</script><footer>&copy; us</footer>"""


def extracted(spark, pages: list[tuple]) -> dict[int, str]:
    rows = [(*row, "clash", "clash", "clash", "clash") for row in pages]
    return {row.page_id: row.text for row in extract_content(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_varying_slots_are_content_and_constant_ones_template(spark):
    pages = [(n, f"https://Site.example:80/{n}", page(f"Story {n} &amp; more", f"<p>First  <b>bo</b>ld\n {n}.<p>Second &lt;one&gt;<br>of {n}.")) for n in range(8)]
    found = extracted(spark, pages)
    assert found == {n: f"Story {n} & more\nFirst bold {n}.\nSecond <one> of {n}." for n in range(8)}


def test_title_and_lead_beside_the_body_stay(spark):
    for outer in ("article", "div"):
        pages = [(n, f"https://{outer}.example/{n}", f"<{outer}><h1>Title {n}</h1><p>Lead {n}</p><div class='body'><p>{f'Long story {n}. ' * 20}</p></div></{outer}>") for n in range(8)]
        assert extracted(spark, pages) == {n: f"Title {n}\nLead {n}\n" + (f"Long story {n}. " * 20).strip() for n in range(8)}


def test_self_closed_and_custom_elements_hide_nothing(spark):
    found = extracted(spark, [(1, "http://a.example/", '<p>one <svg width="3"/> two</p><p>three</p>'), (2, "http://b.example/", "<p>one</p><object-view>two</object-view><p>three</p>"),
                              (3, "http://c.example/", "<p>one<svg><text>no</text></svg></p><script src='a'></script><p>two</p>")])
    assert found == {1: "one two\nthree", 2: "one\ntwo\nthree", 3: "one\ntwo"}


def test_headlines_that_differ_from_the_usual_one_stay(spark):
    body = "<div class='body'><p>{}</p></div></article>"
    pages = [(n, "http://daily.example/", f"<article><h1>{'Daily update' if n < 8 else f'Special {n}'}</h1>" + body.format(f"Story number {n} is long. " * 9)) for n in range(10)]
    found = extracted(spark, pages)
    assert all(found[n].startswith(f"Special {n}\nStory") for n in (8, 9)) and all(found[n].startswith("Story") for n in range(8))


def test_source_lists_in_articles_stay_and_menus_go(spark):
    links = lambda n: f"<ul><li><a href='/{n}'>Link {n}</a></li></ul>"
    pages = [(n, "http://links.example/", f"<div>{links(n)}<article><p>{f'Story {n}. ' * 20}</p>{links(-n - 1)}</article></div>") for n in range(8)]
    assert extracted(spark, pages) == {n: (f"Story {n}. " * 20).strip() + f"\nLink {-n - 1}" for n in range(8)}


def test_copies_of_one_page_keep_their_text(spark):
    found = extracted(spark, [(n, "https://copies.example/x", page("Same", "<p>The only story that there is.")) for n in range(9)])
    assert set(found.values()) == {"Same\nBrought to you daily\nThe only story that there is."}


def test_odd_pages(spark):
    long = "<p>" + "many words " * 40_000
    found = extracted(spark, [(1, None, None), (2, "", ""), (3, "not a url", "plain &eacute; text"), (4, "http://a.example/", "<p>cut <b off"), (5, "http://b.example/", long), (5, "http://b.example/", long)])
    assert found == {1: "", 2: "", 3: "plain é text", 4: "cut <b off", 5: ("many words " * 40_000).strip()}
    assert extract_content(spark.createDataFrame([], SCHEMA)).count() == 0


def best_alignment(a, b, x: int = 0, y: int = 0) -> int:
    """Size of the largest alignment, by trying all choices of children."""
    if a.labels[x] != b.labels[y]:
        return 0
    left, right = a.children[x], b.children[y]
    return 1 + max(sum(best_alignment(a, b, p, q) for p, q in zip(some, others))
                   for k in range(min(len(left), len(right)) + 1) for some in combinations(left, k) for others in combinations(right, k))


def test_alignment_is_the_largest():
    sources = ["<div><p>a<ul><li>b</ul></div><section><p>c</section>", "<ul><li>x</ul><div><h2>t</h2><p>a<ul><li>b</ul></div>", "<section><p>c</section><div><p>a</div>"]
    trees = [parse_page(source)[0] for source in sources]
    for one in trees:
        for other in trees:
            found = align_trees(one, other)
            assert len(found) == best_alignment(read_tree(one), read_tree(other))
            assert all(read_tree(one).labels[a] == read_tree(other).labels[b] for a, b in found.items())
