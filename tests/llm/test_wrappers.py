"""Round-trip tests of main-text extraction using known articles. All sites and pages are synthetic."""

from __future__ import annotations

import html
import random
import re
from itertools import combinations

from pyspark.sql.functions import expr

from coverline.llm import dom, queries
from coverline.llm.wrappers import extract_main_text, induce_wrappers
from coverline.runtime import create_small_dataframe
from tests.llm.support import (
    assert_clashing_columns_preserved,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

NOTICE = "This site is run by volunteers and keeps a record of visits. " * 8

# {0} is the article placeholder; {1} is filler text that varies per page.
LAYOUTS = {
    "marked": """<header><h1>Site</h1></header><nav>{1}</nav><main><article>{0}
        <div class="adSlot">{1}</div><p>Read us every day.</p><footer>{1}</footer></article>
        <section id="comments"><article><p>{1}{1}{1}</article></section></main>
        <aside>{1}</aside>""",
    "named": """<form><div class="page with-sidebar"><div id="top-menu">{1}</div><div class="story">
        {0}</div><div class="sidebar"><p>{1}</div><form><p>{1}<input></form></div></form>""",
    "bare": f"""<div><a href="/">{{1}}</a> | <a href="/b">More</a></div><div>{NOTICE}</div>
        <div>{{1}}</div><div><div>{{0}}</div>
        <div><div><p>{{1}}</div><div><p>{{1}}</div></div></div>""",
    "flat": f"<p>{NOTICE}</p>{{0}}<p>Written by hand.</p>",
    "table": f"<table><tr><td>{NOTICE}<td>{{0}}<tr><td>{{1}}</table>",
}


def make_pages_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    ).coalesce(3)


def make_article(seed):
    paragraphs = [generate_text(100 * seed + n, 30) for n in range(2 + seed % 4)]
    return [f"{generate_text(seed, 5)} & <{seed}>", *paragraphs]


def make_page(site, seed, blocks=None):
    title, *paragraphs = map(html.escape, blocks or make_article(seed))
    body = "".join(f"<p>\n{text.replace(' ', ' <b>', 1)}" for text in paragraphs)
    optional_banner = "<div><img src=x></div>" * (seed % 3 == 0)
    markup = LAYOUTS[site].format(
        f"<h1>{title}</h1>{body}</p>", generate_text(-seed, 12)
    )
    return (
        f"https://{site}.example/{seed}",
        f"<title>{title}</title><body>{optional_banner}{markup}",
    )


def collect_texts(extracted_df):
    return [text for _, text in collect_sorted_rows(extracted_df, "page_id", "text")]


def test_extracts_exact_article_text_from_every_layout(spark):
    page_keys = [(site, seed) for site in LAYOUTS for seed in range(1, 13)]
    pages_df = make_pages_df(
        spark, [(i, *make_page(*key)) for i, key in enumerate(page_keys)]
    )
    extracted_df = extract_main_text(with_clashing_columns(pages_df))
    assert collect_texts(extracted_df) == [
        "\n\n".join(make_article(seed)) for _, seed in page_keys
    ]
    assert_clashing_columns_preserved(extracted_df)

    url, markup = make_page("flat", 50)
    new_pages_df = make_pages_df(
        spark, [(0, url.upper(), markup), (1, "//unknown.example", markup)]
    )
    known, unknown = collect_texts(
        extract_main_text(new_pages_df, induce_wrappers(pages_df))
    )
    assert known == "\n\n".join(make_article(50)) and unknown.startswith(NOTICE.strip())


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    edited = [*make_article(1), "A correction."]
    rows = [
        make_page("marked", 1),
        make_page("marked", 2, edited),
        *[make_page("named", 1)] * 20,
    ]
    rows += [make_page("bare", seed, make_article(max(seed, 10))) for seed in range(30)]
    texts = collect_texts(
        extract_main_text(
            make_pages_df(spark, [(i, *row) for i, row in enumerate(rows)])
        )
    )
    assert texts[1].startswith("\n\n".join(edited))
    assert (texts[2], texts[22]) == (
        "\n\n".join(make_article(1)),
        "\n\n".join(make_article(10)),
    )


def make_non_semantic_page(paragraphs, comments, prefix="", more=""):
    """Build a page with no semantic tag, class, ID or headline identifying the article."""
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    comments_html = "".join(f"<div><p>{text}</p></div>" for text in comments)
    return (
        "//plain.example",
        f"{prefix}<div>{body}{more}</div><div>{comments_html}</div>",
    )


def test_host_wrapper_selects_article_when_comments_are_longer(spark):
    articles = [make_article(seed)[1:] for seed in range(30)]
    rows = [
        make_non_semantic_page(article, [generate_text(-seed, 8)])
        for seed, article in enumerate(articles)
    ]
    rows += [
        make_non_semantic_page(
            ["A brief note."], [generate_text(n, 90) for n in (71, 72)]
        ),
        make_non_semantic_page(
            articles[0][:1], ["Fine."], more="<ul><li>a rare<li>list</ul>"
        ),
        make_non_semantic_page(
            articles[1][:1], ["Good."], more="<p class='wide ad'>Buy it."
        ),
        (
            "//plain.example",
            "<section><h2>Another layout</h2><pre>keeps its text</pre></section>",
        ),
    ]
    articles += [["A brief note."], [articles[0][0], "a rare", "list"], articles[1][:1]]
    articles += [["Another layout", "keeps its text"]]
    pages_df = make_pages_df(
        spark, [(i, *row) for i, row in enumerate([*rows, (None, rows[30][1])])]
    )
    *texts, text_without_host = collect_texts(extract_main_text(pages_df))
    assert texts == ["\n\n".join(blocks) for blocks in articles]
    assert "A brief note." not in text_without_host


def test_wrapper_induction_ignores_votes_for_long_boilerplate(spark):
    articles = [[generate_text(seed, 20)] for seed in range(12)]
    notices = [f"<section><p>{NOTICE}<p>Visit {seed}</section>" for seed in range(12)]
    rows = [
        (i, *make_non_semantic_page(article, [], notices[i]))
        for i, article in enumerate(articles)
    ]
    wrappers_df = induce_wrappers(make_pages_df(spark, rows))
    assert [(len(row.template), row.fields) for row in wrappers_df.collect()] == [
        (1, [])
    ]
    assert collect_texts(
        extract_main_text(make_pages_df(spark, rows), wrappers_df)
    ) == [text for (text,) in articles]


def test_supplied_wrappers_control_extraction_on_sample_data(spark, data_root):
    pages_df = spark.read.parquet(str(data_root / "sf0.1" / "pages.parquet"))
    inverted = expr("transform(fields, f -> struct(f.slot, NOT f.content AS content))")
    wrappers_df = induce_wrappers(pages_df).withColumn("fields", inverted)
    has_footer = [
        "©" in text for text in collect_texts(extract_main_text(pages_df, wrappers_df))
    ]
    assert sum(has_footer) > 0.95 * len(has_footer)


def test_extraction_handles_markup_edge_cases(spark):
    cases = {
        None: "",
        "": "",
        "<nav>only</nav><script>document.write('<p>x</p>')</script><!-- <p>y -->": "",
        "no markup,  1 < 2 &amp 3": "no markup, 1 < 2 & 3",
        "<P>a<BR>b&nbsp;&#x1F3C8;&amp;lt;<p>w<i>or</i>d</b></div>": "a b 🏈&lt;\n\nword",
        "<p>a<span class='ad'>x</span><span hidden>y</span> b<p style='display: none'>z<p>c": (
            "a b\n\nc"
        ),
        "<p>a<ul><li>b<ul><li>c</ul><li><a href=x>d</a> and more</ul>": "a\n\nb\n\nc\n\nd and more",
        "<article><header><h1>a</h1><p>by me</header>b<p>c</p>d</article>e": "a\n\nb\n\nc\n\nd",
        "<p>a<ul><li>b<li><a href=x>c</a></ul><ul><li><a href=x>d</a></ul>": "a\n\nb\n\nc",
        "<article class=no-ads><div class=post-header><h1>a</div>b</article><p>other": "a\n\nb",
        "<article><h1>a</h1><p>b<p>c</article><article><p>a longer teaser": "a\n\nb\n\nc",
        "<pre>a  = 1 <span class=comment># one</span></pre>": "a = 1 # one",
        "<section><p>a long first part</section><section><p>b": "a long first part\n\nb",
        "<p>a<![odd]> b<a href='cut": "a b",
        "<div>" * 5000 + "deep": "deep",
        "<p>word<h2>head</h2>" * 30_000: "\n\n".join(["word", "head"] * 30_000),
    }
    pages_df = make_pages_df(
        spark,
        [(i, [None, "?", f"//{i}"][i % 3], markup) for i, markup in enumerate(cases)],
    )
    assert collect_texts(extract_main_text(pages_df)) == list(cases.values())
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


def test_tree_matching_equals_brute_force_maximum():
    rng = random.Random(1)

    def make_tree(depth):
        return rng.choice("aab"), *(
            make_tree(depth - 1) for _ in range(rng.randint(0, depth))
        )

    def brute_force_match_size(left, right):
        match_sizes = (
            sum(map(brute_force_match_size, left_children, right_children))
            for size in range(len(left))
            for left_children in combinations(left[1:], size)
            for right_children in combinations(right[1:], size)
        )
        return 1 + max(match_sizes) if left[0] == right[0] else 0

    for left, right in [(make_tree(4), make_tree(4)) for _ in range(200)]:
        match_size = dom.simple_tree_matching(left, right)[0]
        aligned = {
            slot
            for slot in dom.slots(left, right).values()
            if re.fullmatch(r"(/\d)+", slot)
        }
        assert match_size == brute_force_match_size(left, right) and len(
            aligned
        ) == max(match_size - 1, 0)


def test_long_pages_with_same_layout_align_in_linear_time(monkeypatch):
    calls = []

    def match_spy(left, right, match=dom.simple_tree_matching):
        calls.append(left)
        return match(left, right)

    monkeypatch.setattr(dom, "simple_tree_matching", match_spy)
    divs = [("div", (f"p.{i}",)) for i in range(2000)]
    edited = ("html", *divs[:900], ("div", ("ul",)), *divs[900:])
    slots = dom.slots(edited, ("html", *divs))
    assert [slots[f"/{i}/0"] for i in (899, 900, 901)] == [
        "/899/0",
        "/div/ul",
        "/900/0",
    ]
    assert len(calls) <= 2 * len(divs) + 1


def test_page_texts_matches_sample_articles(spark, data_root):
    def build_expected_row(page_id, url, markup):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        cleaned = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, cleaned))
        return page_id, url, text, len(text)

    input_dir = data_root / "sf0.1"
    expected = sorted(
        build_expected_row(*row.values())
        for row in read_sample_rows(input_dir, "pages")
    )
    assert collect_sorted_rows(queries.page_texts(spark, str(input_dir))) == expected
