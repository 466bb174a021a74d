"""Test main text extraction on synthetic sites, using repetition with and without markup hints."""

import math
import re
from collections import Counter, defaultdict

import pytest

from playtally.llm.markup import Page
from playtally.llm.pruning import extract_page_text
from playtally.llm.site_style import (
    ExtractionSettings,
    extract_main_text,
    site_style_trees,
)
from tests.llm.corpus import prose, table
from tests.rows import values


def pages(spark, rows):
    return table(spark, rows, "page_id long, url string, html string")


def run_extraction(spark, rows, **settings):
    pages_df = pages(spark, rows)
    extracted_df = extract_main_text(
        pages_df, site_style_trees(pages_df), ExtractionSettings(**settings)
    )
    return values(extracted_df, "page_id", "text", "n_chars")


def make_unlabeled_page(seed):
    return (
        f"<div>{prose('menu', 30)}</div><div>{prose(seed % 3, 9, 'de')}</div>"
        f"<div><div><h2>Story {seed}</h2><p>{prose(seed, 15)}<p>Same last line.</div>"
        f"<div>{prose('about', 80)}</div></div><div>Imprint</div>"
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {"use_markup": False}, {"use_markup": False, "max_broadcast_nodes": 0}],
)
def test_detects_boilerplate_from_repetition_alone(spark, settings):
    seeds = [*range(30), *[5] * 40]
    rows = [
        (n, f"https://u@News.Example:80/{n}", make_unlabeled_page(s))
        for n, s in enumerate(seeds)
    ]
    rows.append((70, "http://other.example/", "<div>Imprint</div>"))
    texts = [f"Story {s} {prose(s, 15)} Same last line." for s in seeds] + ["Imprint"]
    assert run_extraction(spark, rows, **settings) == [
        (n, t, len(t)) for n, t in enumerate(texts)
    ]


@pytest.mark.parametrize("n_pages", [1, 2, 40])
@pytest.mark.parametrize(
    "story",
    [
        '<div class="c2"><h1>{title}</h1><p>{text}</p></div>',
        "<div class=c2><h1 class=c3>{title}</h1><div class=c4><p class=c5>{text}</div></div>",
        '<main><article><h1>{title}</h1>{text}</article><div class="c8">Also {title}</div></main>',
    ],
)
def test_removes_unlabeled_comments_outside_article(spark, story, n_pages):
    def make_page(seed):
        comments = "".join(
            f'<div class="c7">{prose((seed, n), 9)}</div>' for n in range(3)
        )
        body = story.format(title=f"Title {seed}", text=prose(seed, 50 - seed))
        return (
            f'<div class="c1">Welcome to us</div>{body}<div class="c6">{comments}</div>'
        )

    actual = run_extraction(
        spark, [(n, "//site", make_page(n)) for n in range(n_pages)]
    )
    assert [row[1] for row in actual] == [
        f"Title {n} {prose(n, 50 - n)}" for n in range(n_pages)
    ]


def test_removes_repeated_container_but_keeps_repeated_line_in_article(spark):
    html = '<article><h1>T{0}</h1><p>Same line.<div class="k">Offer {1}</div><p>{2}</article>'
    rows = [(n, "//site", html.format(n, n % 2, prose(n))) for n in range(30)]
    texts = [row[1] for row in run_extraction(spark, rows)]
    assert texts == [f"T{n} Same line. {prose(n)}" for n in range(30)]


def test_computes_node_entropies_for_small_site(spark):
    bodies = ["<p>a", "<p>b", "<p>c<p>d", "<h2>e</h2>"]
    rows = [(1, "//site", f"<div>menu</div><div>{body}</div>") for body in bodies]
    tree = {row.node: row for row in site_style_trees(pages(spark, rows)).collect()}
    _, menu, article = (tree[node.key] for node in Page("site", rows[0][2]).nodes)
    assert (menu.n_pages, menu.presentation, menu.content) == pytest.approx((4, 0, 0))
    entropy = -sum(p * math.log(p, 4) for p in (0.5, 0.25, 0.25))
    assert (article.n_layouts, article.presentation, article.content) == pytest.approx(
        (3, entropy, 1)
    )


def test_style_tree_matches_in_memory_reference(spark):
    def make_page(seed):
        links = "".join(f'<a href="/{seed % n}">Go</a> ' for n in (1, 2, 30))
        return (
            make_unlabeled_page(seed)
            + f"<nav>{links}</nav>"
            + "<p>Tail, tail." * (seed % 3)
        )

    rows = [(n, f"//site{n % 2}", make_page(n % 20)) for n in range(25)]
    layouts = defaultdict(Counter)
    features = defaultdict(Counter)
    char_counts = Counter()
    for page in (Page(url[2:], html) for url, html in {row[1:] for row in rows}):
        for node_index, node in enumerate(page.nodes):
            text = " ".join(
                text for owner_index, text in page.blocks if owner_index == node_index
            )
            layouts[node.key][tuple(node.layout)] += 1
            features[node.key].update({*re.findall(r"\w+", text.lower()), *node.links})
            char_counts[node.key] += node.chars
    tree = {row.node: row for row in site_style_trees(pages(spark, rows)).collect()}
    assert tree.keys() == layouts.keys()
    for key, row in tree.items():
        n_pages, feature_counts = layouts[key].total(), features[key]
        probabilities = [n / n_pages for n in layouts[key].values()]
        presentation = -sum(p * math.log(p, n_pages) for p in probabilities)
        entropy = sum(n * math.log(n, n_pages) for n in feature_counts.values()) / max(
            feature_counts.total(), 1
        )
        expected = pytest.approx(
            (n_pages, char_counts[key] / n_pages, presentation, 1 - entropy)
        )
        assert (row.n_pages, row.mean_chars, row.presentation, row.content) == expected


@pytest.mark.parametrize("use_markup", [True, False])
def test_keeps_boilerplate_when_style_tree_is_missing(spark, use_markup):
    pages_df = pages(spark, [(n, "//site", make_unlabeled_page(n)) for n in range(30)])
    settings = ExtractionSettings(use_markup=use_markup)
    texts = values(
        extract_main_text(pages_df, site_style_trees(pages_df).limit(0), settings),
        "text",
    )
    assert all(prose("about", 80) in text for text in texts)


LAYOUTS = [
    '<div class="content-sidebar-wrap"><article><h2>{0}</h2><p>{1}<p>{2}</article></div>',
    '<div class="widget Blog"><h3>{0}</h3><p>{1}<p>{2}</div><div class="widget">About me</div>',
    '<article><h2>{0}</h2><p>{1}</p><section id="market-share"><p>{2}</section></article>',
    '<article><h2>{0}</h2><p>{1}</p><table><tr><td><a href="/x">{2}</a></table></article>',
    '<article><h2>{0}</h2><p>{1}</p><h2 id="social-impact">{2}</h2></article>',
    '<article><h2 id="top"><a href="#top">{0}</a></h2><p>{1}<p>{2}</article>',
    "<article><h2>{0}</h2><p>{1}<p>{2}</article><div><div>{3} {3} {3}</div><div>{3}</div></div>",
    "<main><article><h2>{0}</h2><p>{1}<p>{2}</article><article><h2>Next</h2>{2}</article></main>",
    '<div class="page-with-ads"><article><h2>{0}</h2><p>{1}<div class=ad>{2}</div>{2}</article>',
    "<div><h1>{0}</h1><p>{1}<p>{2}</div><div><article><h3>More</h3>{2}</article></div>",
    "<div><section id=a><h2>{0}</h2>{1}</section><section id=b>{2}</section></div><a href=/>Up</a>",
]


@pytest.mark.parametrize("n_pages", [1, 2, 30])
def test_preserves_article_text_despite_misleading_attributes_and_links(spark, n_pages):
    rows, expected = [], []
    for site_index, layout in enumerate(LAYOUTS):
        for n in range(n_pages):
            parts = (
                prose(-n - 1, 4),
                prose(n, 40),
                prose(n, 12, "fr"),
                prose(n, 200, "de"),
            )
            html = f"<nav><a href=/>Home</a></nav>{layout.format(*parts)}<footer>Bye</footer>"
            rows.append((len(rows), f"//site{site_index}/{n}", html))
            expected.append(" ".join(parts[:3]))
    assert [text for _, text, _ in run_extraction(spark, rows)] == expected


def test_style_tree_overrides_class_name_only_for_varying_text(spark):
    html = '<article><h1>T{0}</h1><p>{1}<div class="share">{2}</div><div class=social>Like us</div>'
    rows = [
        (n, "//site", html.format(n, prose(n), prose(n, 20, "fr"))) for n in range(30)
    ]
    texts = [row[1] for row in run_extraction(spark, rows)]
    assert texts == [f"T{n} {prose(n)} {prose(n, 20, 'fr')}" for n in range(30)]


def test_selects_first_article_when_weights_tie():
    page = Page("site", "<article>one</article><article>two</article>")
    assert extract_page_text(page, {}, 0.5, use_markup=True) == "one"


def test_falls_back_to_markup_without_repetition(spark):
    boilerplate_html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
        <header><h1>Site</h1></header><div id="cookieNotice">Accept?</div><nav>Home</nav>
        <div class="page has-sidebar"><article><header><h1>Fish &amp; chips</h1></header>
        <script>document.write("</p>x")</script><p>Un<b>broken\n words&nbsp;here<br>and there.
        <div class="ad">Buy</div><ul><li>One<li>Two</ul><!-- no --><p hidden>Secret</p>
        <form><label>Mail</label></form><ul><li><a href="/">Next story</a></ul>
        <p>The long and happy <a href="/">end</a> of this little tale &#x263A;</p>
        <section class="comments"><article>First!</article></section></article>
        <aside>More</aside></div><p>Stray</p><footer>Bye"""
    long_text = prose(1, 60_000)
    cases = [
        (
            boilerplate_html,
            "Fish & chips Unbroken words here and there. One Two Next story "
            "The long and happy end of this little tale ☺",
        ),
        (None, ""),
        ("", ""),
        ("<nav>Only a menu</nav><article></article>", ""),
        ("bare 1 < 2 text</b></div><![odd]>", "bare 1 < 2 text"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a b c"),
        ("<div>" * 5000 + long_text, long_text),
    ]
    urls = [None, "no host", *(f"http://site{n}.example" for n in range(9))]
    rows = [(n, urls[n], html) for n, (html, _) in enumerate(cases)]
    expected = [(n, text, len(text)) for n, (_, text) in enumerate(cases)]
    duplicates = [(None, "http://twins.example", "<div>Twice</div>")] * 2
    assert (
        run_extraction(spark, rows + duplicates) == [(None, "Twice", 5)] * 2 + expected
    )


@pytest.mark.parametrize(
    "html",
    [
        '<main><div class="post tag-social category-ads">{}</div></main><footer>Bye</footer>',
        '<main><article class="post has-comments">{}</article></main>',
        '<div class="layout withSidebar"><article>{}</article><div class="sidebar">More</div>',
        '<form id="page"><div class="menu">Home</div><div>{}</div></form>',
        '<article>{}<span class="ad">Buy <b>now</b></span><ins class="adsbygoogle">Sale</ins>',
        "<article><cookie-banner><p>Accept?</p></cookie-banner>{}<site-footer>Bye</site-footer>",
        "<article><video><source src=a>No video</video>{}<canvas>No canvas</canvas></article>",
        '<article>{}<p style="DISPLAY : None">Gone<p style="visibility:hidden">Gone</article>',
        '<div>{}</div><div id="disqus_thread">First!</div><div id="respond">Reply</div>',
        "<article>{}<!-- cut off",
        '<article>{}<a href="/cut',
    ],
)
def test_extracts_exact_article_text_from_common_layouts(html):
    article = f'<h2>Title</h2><p>{prose(1)} <span class="comment"># code</span></p>'
    actual = extract_page_text(
        Page("site", html.format(article)), {}, 0.7, use_markup=True
    )
    assert actual == f"Title {prose(1)} # code"


def test_posts_with_different_topic_tags_share_node_key():
    first, second = (
        Page("site", f'<div class="post tag-{topic}">') for topic in ("cats", "dogs")
    )
    assert first.nodes[1].key == second.nodes[1].key


def test_empty_input_returns_no_texts(spark):
    assert run_extraction(spark, []) == []
