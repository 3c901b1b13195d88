"""Test main text extraction on synthetic page layouts, with and without semantic tags and class names."""

import math
import random
from statistics import pvariance

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.llm.main_text import (
    find_dense_lines,
    extract_main_text,
    main_text,
    gaussian_smooth,
    two_means_threshold,
)
from evenkeel.llm.page_lines import parse_page
from tests.llm.corpus import documents, random_text, table

BLOCKS = [
    "A title",
    random_text(1, 70),
    "Yes.",
    random_text(2, 40),
    "Heading",
    "one",
    "two",
    random_text(3, 90),
    "End.",
]
BODY = "<h1>{}</h1><p>{}</p><p>{}<p>{}</p><h2 id='comments'>{}</h2><ul><li>{}<li>{}</ul><p>{}</p><p>{}</p>".format(
    *BLOCKS
)
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{i}'>Section {i}</a></li>" for i in range(8))
    + "</ul>"
)
COMMENT_TEMPLATE = (
    "<div><div><b>Reader {}</b> <a href='#'>Reply</a></div><p>{}</p></div>"
)
COMMENTS_HTML = "".join(
    COMMENT_TEMPLATE.format(i, random_text(i, 45)) for i in range(9)
)
NOTICE = random_text(20, 25)
SMALL_PRINT = random_text(21, 15)
HEAD = "<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>x='</p><p>no'</script></head>"
FRAGMENTS = [
    *"<>&'=/ x\x00",
    "<p>",
    "</p>",
    "<div",
    "</html>",
    "<![",
    "<!--",
    "<li>",
    "<h1>",
    "&#9999999;",
]

PAGE_LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{LINKS}</header><div>{NOTICE}</div><main><article>{BODY}
        <aside>{NOTICE}</aside><footer>{SMALL_PRINT}</footer></article><section>{COMMENTS_HTML}</section></main>
        <footer>{SMALL_PRINT}</footer>""",
    "named": f"""<div id='topNav'>{LINKS}</div><div class='cookie-bar'>{NOTICE}</div><div class='page has-sidebar'>
        <div class='text'>{BODY}<div class='ad_slot'>{NOTICE}</div><div id='comments'>{COMMENTS_HTML}</div></div>
        <div class='sidebar'><p>{random_text(5, 400)}</p></div></div><div class='site-footer'>{SMALL_PRINT}</div>""",
    "nameless": f"""<div>{LINKS}</div><div>{NOTICE}</div><div><div>{BODY}</div><div>{LINKS}</div></div>
        <div><h3>9 opinions</h3>{COMMENTS_HTML}</div><div>{SMALL_PRINT}</div>""",
    "remarks in main": f"{LINKS}<main><div>{BODY}</div><div><h3>9 opinions</h3>{COMMENTS_HTML}</div></main>",
    "remarks in the article": f"{LINKS}<div>{BODY}<section>{COMMENTS_HTML}</section></div><div>{SMALL_PRINT}</div>",
    "longer side column": f"<div><div>{BODY}</div><div class='c2'><p>{random_text(7, 300)}</p>{LINKS}</div></div>",
    "columns under a notice": f"<p>{NOTICE}</p><div>{LINKS}Hello</div><div>{LINKS}<div>{BODY}</div></div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{LINKS}<tr><td>{SMALL_PRINT}</table>",
    "flat": f"{LINKS}<div>Welcome</div>{BODY}{LINKS}<form><p>{NOTICE}</p></form><div>(c) Site</div>",
    "title apart": f"<div>{LINKS}</div><div>{BODY.replace('</h1>', '</h1><div>')}</div></div><div>{SMALL_PRINT}</div>",
    "sections": f"{LINKS}<div><section>{BODY.replace('<h2', '</section><section><h2')}</section></div>{LINKS}",
    "wrapped in a form": f"""<form>{LINKS}
        <article>{BODY.replace('<h1>', '<header><h1>').replace('</h1>', '</h1>By X</header>')}
        <section class='comments'><article><p>{random_text(6, 900)}</p></article></section></article></form>""",
    "in a form without an article": f"<form id=aspnetForm>{LINKS}<div>{BODY}</div><div>{SMALL_PRINT}</div></form>",
    "in a wrapper that names its sidebar": f"""{LINKS}<div class='content-sidebar-wrap'><div>{BODY}</div>
        <div class='sidebar'>{NOTICE}</div></div><div>{SMALL_PRINT}</div>""",
    "one remark": f"{LINKS}<div>{BODY}{COMMENT_TEMPLATE.format(1, random_text(8, 45))}</div><div>{SMALL_PRINT}</div>",
    "one remark under a heading": f"""<article>{BODY}<h3>1 comment</h3><div><p>Ana</p><p>{random_text(8, 45)}</p></div>
        </article><div>{SMALL_PRINT}</div>""",
    "one unsigned remark": f"<div><div class='a'>{BODY}</div><div><b>Ana</b><p>{random_text(8, 45)}</p></div></div>",
    "advert between paragraphs": f"""<article>{BODY.replace('<h2', f'<p class="ad">{SMALL_PRINT}</p><h2')}</article>
        <div>{NOTICE}</div>""",
    "teasers beside a flat article": f"{BODY}<div>{f'<div>{LINKS}</div><div>{SMALL_PRINT}</div>' * 3}</div>",
}


# Article markup that resembles boilerplate, mapped to the text blocks it should produce.
BOILERPLATE_LOOKALIKES = {
    f"<section id='related-work'><h2>Related work</h2><p>{NOTICE}</p></section>": [
        "Related work",
        NOTICE,
    ],
    f"<section id='social-impact'><h2>Impact</h2><p>{SMALL_PRINT}</p></section>": [
        "Impact",
        SMALL_PRINT,
    ],
    f"<div class='related'><p>{random_text(9, 200)}</p><p>So.</p></div>": [
        random_text(9, 200),
        "So.",
    ],
    "<pre><span class='hljs-comment'># why</span> x<br><span class='comment'># so</span></pre>": [
        "# why x",
        "# so",
    ],
    "".join(
        f"<div class=step><div>Step {i}</div><p>{NOTICE}</p></div>" for i in (1, 2)
    ): [
        *("Step 1", NOTICE),
        *("Step 2", NOTICE),
    ],
    "<p><a href='/report'>The full report</a></p>": ["The full report"],
    "<ul><li>See<li><a href='/x'>this</a></ul>": ["See", "this"],
    "<table><tr><td>1<td><a href='/x'>2</a></table>": ["1", "2"],
    "<h2>Comments</h2><p>They start with #.</p><h2>Loops</h2><p>Use for.</p>": [
        *("Comments", "They start with #."),
        *("Loops", "Use for."),
    ],
}


def extract_blocks(body, sigma=1.0):
    return extract_main_text(
        f"{HEAD}<body class='no-ads'>{body}</body></html>", sigma
    ).split("\n")


@pytest.mark.parametrize("design", PAGE_LAYOUTS)
def test_extracts_only_article_text(design):
    assert extract_blocks(PAGE_LAYOUTS[design]) == BLOCKS


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize(
    "markup", BOILERPLATE_LOOKALIKES, ids=range(len(BOILERPLATE_LOOKALIKES))
)
def test_keeps_article_content_that_resembles_boilerplate(tag, markup):
    page = f"{LINKS}<{tag} class='story'>{BODY}{markup}</{tag}><div>{SMALL_PRINT}</div>"
    assert extract_blocks(page) == BLOCKS + BOILERPLATE_LOOKALIKES[markup]


def test_extraction_depends_on_threshold_and_smoothing(monkeypatch):
    assert (
        sum(
            extract_blocks(page, sigma=0.01) != BLOCKS for page in PAGE_LAYOUTS.values()
        )
        > len(PAGE_LAYOUTS) / 3
    )
    monkeypatch.setattr("evenkeel.llm.main_text.threshold_of", lambda *_: -math.inf)
    assert (
        sum(extract_blocks(page) != BLOCKS for page in PAGE_LAYOUTS.values())
        > 3 * len(PAGE_LAYOUTS) / 4
    )
    monkeypatch.setattr("evenkeel.llm.main_text.threshold_of", lambda *_: math.inf)
    assert all(extract_blocks(page) == [""] for page in PAGE_LAYOUTS.values())


@pytest.mark.parametrize("seed", range(20))
def test_dense_lines_match_reference_implementation(seed):
    rng, page, log_densities, line_indices = (
        random.Random(seed),
        "<body><br>",
        [math.log(0.1)],
        [],
    )
    for i in range(30):
        text = random_text(i, rng.choice([1, 3, 20, 80]))
        n_tags = rng.randrange(3)
        is_link = rng.random() < 0.4
        page += (
            "<p>"
            + "<i></i>" * n_tags
            + (f"<a href=x>{text}</a>" if is_link else text)
            + "</p>"
        )
        line_indices.append(len(log_densities))
        log_densities.append(
            math.log(
                0.1
                + (0 if is_link else min(len(text) / (2 + 2 * n_tags + (i == 0)), 60))
            )
        )
    log_densities += [math.log(0.1)] * 2

    def smooth_at(center):
        weights = {
            j: math.exp(-((j - center) ** 2) / 2)
            for j in range(len(log_densities))
            if abs(j - center) <= 3
        }
        return sum(log_densities[j] * weight for j, weight in weights.items()) / sum(
            weights.values()
        )

    def within_cluster_sse(threshold):
        clusters = [x for x in smoothed if x < threshold], [
            x for x in smoothed if x >= threshold
        ]
        return sum(pvariance(cluster) * len(cluster) for cluster in clusters if cluster)

    smoothed = [smooth_at(i) for i in range(len(log_densities))]
    threshold = max(min(smoothed, key=within_cluster_sse), math.log(0.7))
    assert list(find_dense_lines(parse_page(page).lines, np.ones(30), 1.0)) == [
        smoothed[i] >= threshold for i in line_indices
    ]


def test_handles_html_entities_whitespace_and_inline_markup():
    page = (
        "<article><p> a&amp;b&nbsp;&#233;\n\t<b>bo</b>ld <a href=x>link</a><!-- no -->"
    )
    page += "<br>&lt;p&gt;<span hidden>no</span>"
    assert extract_main_text(page) == "a&b é bold link\n<p>"


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(2, 3.0), 2) == pytest.approx([3, 3])
    assert gaussian_smooth(np.eye(21)[10], 1)[9:12] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert two_means_threshold(np.array([9, 0, 1, 7, 2, 8, 0.5])) == 7


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_main_text("".join(fragments)).split("\n")
    )


def test_handles_null_empty_deeply_nested_and_long_pages(spark):
    long_text = random_text(0, 200_000)
    pages = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav>": "",
        "just text": "just text",
        "<b>" * 20_000 + "deep": "deep",
    }
    pages |= {
        f"<div class=ad>{NOTICE}</div><article><h1></h1></article><footer>{NOTICE}</footer>": ""
    }
    pages |= {
        f"<p>{long_text}</p><p>Last.": f"{long_text}\nLast.",
        "<p>a &#" + "9" * 5000 + ";": "a \ufffd",
    }
    assert (
        dict(documents(spark, pages).select("text", main_text("text")).collect())
        == pages
    )
    assert (
        table(spark, [(None, "<p>a")] * 2).select(main_text("text")).collect()
        == [("a",)] * 2
    )
    assert documents(spark, []).select(main_text("text")).collect() == []
