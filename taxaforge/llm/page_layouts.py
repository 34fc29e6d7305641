"""Synthetic labelled pages in common layouts, for bootstrapping an extractor without other labels.

The words are random placeholders, since the extractor uses only markup and text structure.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

# In these templates, a placeholder such as {3-9} expands to three to nine random words.
_PAGE_TEMPLATES = [
    "{top}<main><article>{story}</article>{extra}</main>{extra}{bottom}",
    "{top}{extra}<article>{story}{extra}</article>{bottom}",
    '<div id="page">{top}<div class="content">{story}</div>{extra}{extra}{bottom}</div>',
    '{extra}{top}<div role="main"><section>{story}</section></div>{extra}{bottom}',
    "<div>{links}<div>{story}</div>{links}<div>© {3-9}</div></div>",
    "{top}<div>{story}</div>{extra}{bottom}",
    "<table><tr><td>{links}</td><td>{story}</td></tr></table>{bottom}",
    '<form>{top}<div id="main"><article>{story}</article><div>{9-80}.</div></div></form>',
    "<div><p>{9-40}.</p></div>{links}<div>{story}</div><div><h3>{1-3}</h3><p>{8-60}.</p></div>",
    "<div><div>{story}</div><div><div><b>{1-2}</b><p>{5-70}.</p></div><p>{5-50}.</p></div></div>",
    "<table><tr><td>{story}<td>{links}<p>{8-50}.</p><tr><td colspan=2>{5-50}.</table>",
    "{top}<main><div>{story}</div><div><h3>2 comments</h3><p>{5-70}.<p>{5-70}.</div></main>",
    "{story}",
]
_SECTION_TEMPLATES = {
    "top": [
        "<header><h1>{1-3}</h1><p>{3-9}</p><nav>{links}</nav></header>",
        '<div id="header"><a>{1-3}</a></div><div class="menu">{links}</div>',
        "<nav>{links}</nav>",
    ],
    "extra": [
        "<aside><h3>{1-3}</h3><p>{8-70}.</p>{links}</aside>",
        '<div class="sidebar"><h2>{1-3}</h2><p>{8-70}.</p></div>',
        '<div class="cookie-notice"><p>{9-40}.</p><button>{1-2}</button></div>',
        '<div class="ad">{3-30}.</div>',
        "<form><p>{5-20}.</p><label>{1-3}</label><button>{1-2}</button></form>",
        '<section id="comments"><h2>{1-3}</h2><article><p>{5-90}.</p><p>{5-90}.</p></article>'
        "</section>",
        '<ol class="replies"><li><b>{1-2}</b><p>{5-60}.</p></li><li>{5-60}.</li></ol>',
    ],
    "bottom": [
        "<footer><p>© {3-30}.</p>{links}</footer>",
        '<div class="footer"><p>{5-40}.</p></div>',
    ],
    "links": [
        "<ul><li><a>{1-2}</a></li><li><a>{1-3}</a></li><li><a>{1-9}</a></li></ul>",
        "<div><a>{1-2}</a> | <a>{1-2}</a> | <a>{1-3}</a></div>",
        "<div><p><a>{4-14}.</a></p><p><a>{4-14}.</a></p></div>",
    ],
}
_HEADING_TEMPLATES = [
    "<h1>{2-12}</h1>",
    "<h1>{2-12}.</h1>",
    "<h2>{2-9}</h2>",
    "<p>{1-80}.</p>",
]
_ARTICLE_BLOCK_TEMPLATES = [
    *["<p>{20-120}.</p>"] * 5,
    "<p>{1-15}.</p>",
    "<p>{1-30}</p>",
    "<p>{5-40} <a>{1-4}</a> {5-40}.</p>",
    "<div>{15-90}.</div>",
    "<h2>{1-8}</h2>",
    "<h3>{1-8}</h3>",
    "<ul><li>{1-20}</li></ul>",
    "<ol><li>{3-20}.</li></ol>",
    "<blockquote><p>{8-50}.</p></blockquote>",
    "<pre>{3-40}</pre>",
    "<table><tr><td>{1-6}</td></tr></table>",
]


def generate_pages(n_pages: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield ``(html, main_text)`` pairs, some with boilerplate such as ads inside the article."""
    rng = random.Random(seed)

    def render(template: str) -> str:
        return re.sub(
            r"\{(?:(\d+)-(\d+)|(top|extra|bottom|links))\}",
            expand_placeholder,
            template,
        )

    def expand_placeholder(match: re.Match) -> str:
        if match[3]:
            return render(rng.choice(_SECTION_TEMPLATES[match[3]]))
        n_words = rng.randint(int(match[1]), int(match[2]))
        return " ".join(f"w{rng.getrandbits(20):x}" for _ in range(n_words))

    for page_index in range(n_pages):
        templates = [
            rng.choice(_HEADING_TEMPLATES),
            *rng.choices(_ARTICLE_BLOCK_TEMPLATES, k=rng.randint(0, 10)),
        ]
        blocks = [render(template) for template in templates]
        article = "".join(
            block + render("{extra}") * (rng.random() < 0.1) for block in blocks
        )
        page = render(_PAGE_TEMPLATES[page_index % len(_PAGE_TEMPLATES)]).replace(
            "{story}", article
        )
        main_text = "\n\n".join(re.sub("<.*?>", "", block) for block in blocks)
        yield (
            f"<html><body>{page}</body></html>" if rng.random() < 0.8 else page
        ), main_text
