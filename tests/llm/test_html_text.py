import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from airtraffic.llm import corpus
from airtraffic.llm.html_blocks import compute_block_features, extract_text_blocks
from airtraffic.llm.html_text import extract_main_text, fit_block_classifier
from tests.compare import assert_same_rows, records, to_sorted_tuples
from tests.llm.made_up import create_df, generate_words, with_conflicting_columns

# All pages in this file are synthetic, and none shares a layout with the labelled training pages.
PAGE_SCHEMA = "page_id long, html string"
FIRST, SECOND, NOISE = (
    " ".join(generate_words(length, length)) for length in (48, 75, 55)
)
NAV_LINKS = (
    "<div>"
    + " | ".join(f"<a href='/{word}'>{word}</a>" for word in generate_words(8, 0))
    + "</div>"
)
BODY = f"<h1>The title here</h1><p>{FIRST}<p>So it was.<p>{SECOND}</p>"
LAYOUTS = [
    f"<body class=sidebar-left><div id=cookieNotice>{NOISE}</div><header>{NOISE}</header><article>{BODY}"
    f"<div class='ad-slot'>{NOISE}</div><section class=comment-list><p>{NOISE}</section></article>{NAV_LINKS}",
    f"<div class='page has-sidebar'>{NAV_LINKS}<div role=main>{BODY}<form>{NOISE}</form></div><aside>{NOISE}</aside></div>",
    f"<div class=site-header>{NOISE}</div><div class=entry-content>{BODY}</div><div>{NOISE}</div><!-- {NOISE} -->",
    f"<title>{NOISE}</title>{NAV_LINKS}<center>{BODY}</center>{NAV_LINKS}<div>© 2020 Someone</div>",
    f"<nav><div>{NAV_LINKS}</nav><ARTICLE>{BODY}<script>x = '</p>{NOISE}'</script><p hidden>{NOISE}</p><style>p</style>",
]
TITLE = "<h1>The title here</h1>"
REST = f"<div>So it was.</div><div>{SECOND}</div>"
TEASER = "<article><h3><a href=/next>Another story</a></h3><p>A line about what it tells.</article>"
MISLEADING_MARKUP = {
    "notice left open": f"<article><p class=notice>{NOISE}{TITLE}<div>{FIRST}</div>{REST}</article>",
    "list item left open": f"<article>{TITLE}<ul><li class=ad><b>{NOISE}<li>{FIRST}</ul>{REST}</article>",
    "cell left open": f"<article>{TITLE}<table><tr class=ad><td><p>{NOISE}<tr><td>{FIRST}</table>{REST}</article>",
    "menu left open": f"<nav>{NAV_LINKS}<article>{BODY}</article><div>{NOISE}</div>",
    "wrapper named like a sidebar": f"<div class=content-sidebar-wrap><article>{BODY}</article><aside>{NOISE}</aside>",
    "article named like comments": f"<article class='post comments-open'>{BODY}<div id=comments>{NOISE}</article>",
    "heading named by its words": f"<article><h1 id=social-news>The title here</h1><p>{FIRST}{REST}</article>",
    "teasers beside the text": f"<main>{BODY}</main><div>{TEASER * 3}</div>",
    "teasers after the article": f"<article>{BODY}</article>{TEASER * 3}",
    "article in a sidebar": f"<aside><article><h1>Also</h1>{NOISE}</article></aside><div class=post>{BODY}</div>",
    "hidden by style": f"<article>{BODY}<p style='DISPLAY: NONE'>{NOISE}<p style='visibility:hidden'>{NOISE}</article>",
    "not hidden by style": f"<article style='backface-visibility:hidden'>{BODY}</article>",
    "inline advert": f"<article>{BODY}<ins class=ad>{NOISE}</ins> <span class=share>Pass it on</span></article>",
    "inline name in a sentence": f"<article>{TITLE}<p>{FIRST}<p><span class=comment>So</span> it was.<p>{SECOND}",
    "line break as an end tag": f"<article>{TITLE}<p>{FIRST}</br>So it was.<br/>{SECOND}</article>",
    "comments under a heading": f"<article>{BODY}<h2>3 Comments</h2><h4>Someone</h4><p>{NOISE}</article>",
    "comments on a plain page": f"{NAV_LINKS}{BODY}<h3>Kommentare (2)</h3><p>{NOISE}<h3>Leave a reply</h3><p>{NOISE}",
    "comments that quote the title": f"<main>{BODY}<h2>2 thoughts on “It”</h2><p>{NOISE}</main><h2>About</h2>",
    "furniture named by its heading": f"<article>{BODY}<section id=related-posts><h2>Related posts</h2><p>{NOISE}",
    "furniture with a title of its own": f"<article>{BODY}<section id=ad-slot><h2>Buy a boat</h2><p>{NOISE}",
    "furniture by class and id": f"<article>{BODY}<section class=promo id=social-club><h2>Social club</h2><p>{NOISE}",
}
CONTENT_SECTION_PAGES = [
    f"<article>{BODY}<section id=related-work><h2>2. Related work</h2><p>{FIRST}</section></article>",
    f"<main>{BODY}<section id=the-social-contract><h2>The social contract</h2><p>{FIRST}</section></main>",
    f"<article>{BODY}<h2>Comments</h2><p>{FIRST}<h2>Variables</h2><p>{SECOND}</article>",
    f"<article><h2>Comments</h2><p>{FIRST}<p>{SECOND}</article>",
    f"<article>{BODY}<h2>Comments on the ruling</h2><p>{FIRST}</article>",
]


def test_extracts_article_from_unseen_layouts(spark):
    result_df = extract_main_text(create_df(spark, enumerate(LAYOUTS), PAGE_SCHEMA))
    assert to_sorted_tuples(result_df, "page_id", "text") == [
        (page_id, f"The title here {FIRST} So it was. {SECOND}") for page_id in range(5)
    ]


@pytest.fixture(scope="module")
def texts_despite_markup(spark):
    pages_df = create_df(spark, MISLEADING_MARKUP.items(), "case string, html string")
    return dict(to_sorted_tuples(extract_main_text(pages_df), "case", "text"))


@pytest.mark.parametrize("case", MISLEADING_MARKUP)
def test_extracts_exact_article_text_despite_misleading_markup(
    texts_despite_markup, case
):
    assert texts_despite_markup[case] == f"The title here {FIRST} So it was. {SECOND}"


def test_keeps_content_sections_named_like_boilerplate(spark):
    expected = [
        (page_id, " ".join(re.sub("<[^>]*>", " ", page).split()))
        for page_id, page in enumerate(CONTENT_SECTION_PAGES)
    ]
    assert (
        to_sorted_tuples(
            extract_main_text(
                create_df(spark, enumerate(CONTENT_SECTION_PAGES), PAGE_SCHEMA)
            ),
            "page_id",
            "text",
        )
        == expected
    )


def test_empty_article_does_not_fall_back_to_comments(spark):
    page = f"<header><h1>The site</h1></header><article></article><div id=comments><article><p>{NOISE}</article></div>"
    assert to_sorted_tuples(
        extract_main_text(create_df(spark, [(1, page)], PAGE_SCHEMA)), "text"
    ) == [("",)]


def test_extracts_article_element_text_from_sample_pages(spark, sample_dir):
    for page in records(extract_main_text(corpus.read(spark, sample_dir, "pages"))):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        assert page["text"] == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_features_include_word_count_and_link_density_of_block_and_neighbours():
    blocks = extract_text_blocks(
        "<p>un<b>broken</b>&amp;\n &lt;p&gt;<br>on<p><a href=x>one two</a> three four<hr>end"
    )
    assert [block.text for block in blocks] == [
        "unbroken& <p> on",
        "one two three four",
        "end",
    ]
    assert compute_block_features(blocks)[1, 4:].tolist() == [4, 6 / 15, 3, 0, 1, 0]


@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? <p <a <!-- -- ]] = ' & &# ; x <script> </p> <svg/>".split()
            + [" "]
        )
    )
)
def test_malformed_markup_never_raises(fragments):
    assert all(block.words for block in extract_text_blocks("".join(fragments)))


def test_handles_edge_case_pages(spark):
    long_page = "<article>" + f"<div>{FIRST}" * 20_000
    pages = [
        (None, None),
        (1, ""),
        (2, f"<nav>{NAV_LINKS}</nav>"),
        (3, "Plain text"),
        (3, "Plain text"),
        (4, long_page),
    ]
    input_df = with_conflicting_columns(create_df(spark, pages, PAGE_SCHEMA), "text")
    expected = [
        (None, ""),
        (1, ""),
        (2, ""),
        (3, "Plain text"),
        (3, "Plain text"),
        (4, " ".join([FIRST] * 20_000)),
    ]
    assert_same_rows(extract_main_text(input_df).select("page_id", "text"), expected)
    assert to_sorted_tuples(extract_main_text(input_df.limit(0))) == []


def test_classifier_learns_site_layout_from_labelled_pages(spark):
    def make_link_only_page(seed):
        lines = [" ".join(generate_words(17, seed + i)) for i in range(6)]
        return "".join(f"<div><a href=x>{line}</a></div>" for line in lines), " ".join(
            lines
        )

    classifier = fit_block_classifier(
        create_df(
            spark,
            map(make_link_only_page, range(0, 200, 10)),
            "html string, main_text string",
        )
    )
    page, expected_text = make_link_only_page(500)
    assert to_sorted_tuples(
        extract_main_text(create_df(spark, [(1, page)], PAGE_SCHEMA)), "text"
    ) == [("",)]
    assert to_sorted_tuples(
        extract_main_text(create_df(spark, [(1, page)], PAGE_SCHEMA), classifier),
        "text",
    ) == [(expected_text,)]
