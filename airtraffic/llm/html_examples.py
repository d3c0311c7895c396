"""A small training set of labelled text blocks, generated from hand-written templates of common page layouts.

In a template, `+40` stands for 40 words of article text and `-3` for 3 words of boilerplate. Article templates are
inserted into each layout, with word counts randomly varied around the given values.
"""

import random
import re

import numpy as np

from airtraffic.llm.html_blocks import compute_block_features, extract_text_blocks

VARIATIONS = 3

_MENU = (
    "<ul><li><a href>-1</a><li><a href>-2</a><li><a href>-1</a><li><a href>-3</a></ul>"
)
_TEASERS = (
    "<h3>-2</h3><ul><li><a href>-9</a><li><a href>-12</a> -2<li><a href>-7</a></ul>"
)
_CARDS = "<article><h2><a href>-7</a></h2><p>-20</article><article><h4><a href>-3</a></h4><p>-6</article>"
_LEGAL = "<p>-6 <a href>-2</a> <a href>-2</a></p>"
_BREADCRUMBS = "<div><a href>-1</a> -1 <a href>-2</a> -1 <a href>-2</a></div>"

PROSE_TEMPLATES = (
    "<h1>+8</h1><p>+60<p>+30 <a href>+3</a> +20<p>+5<h2>+4</h2><p>+90<ul><li>+6<li>+3<li>+11</ul><p>+45</p>",
    "<h1>+3</h1><p>+120<p>+3<p>+70<p>+28</p>",
    "<h2>+5</h2><div>+40</div><div>+25 <a href>+5</a></div><div>+2</div><div>+200</div>",
    "<p>+35 <a href>+2</a><p>+20 <a href>+4</a> +30<p>+50</p>",
)
# Articles that can be distinguished from boilerplate only by the surrounding markup.
FRAGMENT_TEMPLATES = (
    "<h1>+3</h1><p>+1<p>+2<p>+4<p>+1</p>",
    "<header><h1><a href>+7</a></h1><p class=byline>-4</header><p>+9<div class=ad>-15</div><p>+300<aside>-35</aside>+2",
    "<p>+2 <a href>+6</a><p>+25<table><tr><td>+1<td>+2<tr><td>+1<td>+1</table><form><p>-22<label>-2</label></form>",
    "<p>+14</p>",
    "<p>+8 <a href>+3</a><p>+4</p>",
)
SEMANTIC_LAYOUTS = (
    "<article>@</article>",
    f"<header><h1>-2</h1><p>-7</p><nav>{_MENU}</nav></header><article>@</article><footer><p>-30</p></footer>",
    f"<nav>{_MENU}</nav><div>-12</div><article>@</article><div>-40</div>{_LEGAL}",
    f"<div class=cookie>-45</div><main>{_BREADCRUMBS}<article>@</article>{_TEASERS}<p>-25</main>",
    f"{_MENU}<article>@</article><section id=comments><h2>-2</h2><article><p>-70<p>-20</article></section><p>-90</p>",
    f"<header>{_MENU}</header><main>@<div class=share>-3</div></main><div>-28</div><footer>-9</footer>",
    f"<div>-14</div><main>@{_MENU}</main><aside><h2>-3</h2><p>-80</p>{_TEASERS}</aside>",
    f"<div id=header>-3{_MENU}</div><div id=content>{_BREADCRUMBS}@</div><div id=sidebar>-50</div><div id=footer>{_LEGAL}",
    "<div>-35</div><div class=post>@</div><div class=comments><p>-3<p>-55<p>-120</div>",
    f"<form><div>{_MENU}</div><div class=story>@</div><div>-18</div></form>",
    f"<aside>{_CARDS}</aside><main>@</main><section class=related>{_CARDS}</section>",
    f"<div class=entry>@</div><div class=promo>{_CARDS}</div>",
    f"<article>@</article><footer>{_CARDS}</footer>",
)
PLAIN_LAYOUTS = (
    "@",
    f"<div>-2</div>{_MENU}<div>@</div>{_TEASERS}{_LEGAL}",
    f"<table><tr><td>{_MENU}<td>@<td>{_TEASERS}</table><p>-7</p>",
    f"{_MENU}<p>-4</p>{_BREADCRUMBS}@{_BREADCRUMBS}<p>-5<p>-3",
    f"{_BREADCRUMBS}@{_MENU}<p>-3",
    f"<nav>{_MENU}</nav>@<p>+4</p><form>-12</form><footer>-60</footer>",
)
FULL_PAGE_TEMPLATES = (
    "+1",
    "+2",
    "+4",
    "+9",
    "+80",
    "<p>+3<p>+5<p>+2</p>",
    f"<p>-3</p>{_MENU}{_TEASERS}{_TEASERS}{_LEGAL}",
)


def build_labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """Return the features and labels (1 for article, 0 for boilerplate) of every block in the templates."""
    templates = [
        layout.replace("@", article)
        for layout in SEMANTIC_LAYOUTS
        for article in PROSE_TEMPLATES + FRAGMENT_TEMPLATES
    ]
    templates += [
        *(
            layout.replace("@", article)
            for layout in PLAIN_LAYOUTS
            for article in PROSE_TEMPLATES
        ),
        *FULL_PAGE_TEMPLATES,
    ]
    rng = random.Random(0)

    def expand_placeholder(match: re.Match) -> str:
        return f"{match[1]} " * max(round(int(match[2]) * 2 ** rng.uniform(-1, 1)), 1)

    pages = [
        extract_text_blocks(re.sub(r"([+-])(\d+)", expand_placeholder, template))
        for template in templates * VARIATIONS
    ]
    labels = [block.text.startswith("+") for blocks in pages for block in blocks]
    return np.concatenate(
        [compute_block_features(blocks) for blocks in pages]
    ), np.array(labels, float)
