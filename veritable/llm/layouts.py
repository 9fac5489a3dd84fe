"""Labelled web pages to train the main-text model on.

The pages combine the usual ways to lay out an article and what surrounds it.
Their words are made up, since only the structure is to be learned.
"""

from __future__ import annotations

import random

# What holds the article itself, and what surrounds it; {0} stands for the inner blocks.
ARTICLE = (
    "<article>{0}</article>", "<main><article>{0}</article></main>", "<main>{0}</main>", '<div class="content">{0}</div>', '<div id="main-content">{0}</div>',
    '<div class="post"><div class="entry-content">{0}</div></div>', '<section class="story-body">{0}</section>', '<div class="article-text">{0}</div>',
    '<div id="page"><div class="text">{0}</div></div>', "<div>{0}</div>", "{0}", '<div role="main">{0}</div>', "<table><tr><td>{0}</td></tr></table>",
)
AROUND = (
    "<nav>{0}</nav>", '<div class="menu">{0}</div>', '<ul id="navigation">{0}</ul>', "<header>{0}</header>", '<div class="site-header">{0}</div>',
    "<footer>{0}</footer>", '<div id="footer">{0}</div>', "<aside>{0}</aside>", '<div class="sidebar">{0}</div>', '<div class="widget related-posts">{0}</div>',
    '<div class="ad">{0}</div>', '<div class="advert banner">{0}</div>', '<div class="sponsored promo">{0}</div>', '<div class="ads">{0}</div>',
    '<div class="cookie-notice">{0}</div>', '<div id="consent" class="notice">{0}</div>', '<div class="alert popup">{0}</div>', '<div role="dialog">{0}</div>',
    "<form>{0}<button>{1}</button></form>", '<div class="newsletter subscribe"><form>{0}</form></div>', '<div class="share social">{0}</div>',
    '<div class="breadcrumbs">{0}</div>', '<section id="comments">{0}</section>', '<div class="comment">{0}</div>', '<ol class="comment-list">{0}</ol>',
    '<div class="user-comments replies">{0}</div>', '<div class="discussion">{0}</div>', '<div class="disclaimer">{0}</div>', "<noscript>{0}</noscript>",
)

# Names that classes and ids give to such parts.
AROUND_NAMES = (
    "masthead toolbar topbar navbar nav submenu pagination pager tags related recommended teaser more-stories modal overlay popup gdpr privacy cookies banner "
    "signup login search subscribe newsletter advertisement adsense sponsor promo sidebar widget rail footer copyright legal social sharing follow comments "
    "comment-form disqus respond reactions reviews feedback notice warning announcement breadcrumb skip-link contact"
).split()
ARTICLE_NAMES = "article article-body post post-body post-content entry story story-content text body body-text content main main-text page-content prose blog-post".split()


def _named(draw: random.Random, names: list[str], inner: str) -> str:
    tag = draw.choice(("div", "div", "section"))
    return f'<{tag} {draw.choice(("class", "id"))}="{draw.choice(names)}">{inner}</{tag}>'


def _words(draw: random.Random, least: int, most: int) -> str:
    words = ["".join(draw.choice("abdeilmnorstu") for _ in range(draw.randint(1, 9))) for _ in range(draw.randint(least, most))]
    return " ".join(words).capitalize() + draw.choice((".", ".", ".", "!", "?", ""))


def _paragraphs(draw: random.Random, most: int) -> str:
    kinds = ("<p>{0}</p>", "<p>{0}</p>", "<p>{0}</p>", "<p>{0}<br>{0}</p>", "<p><b>{0}</b> {0}</p>", "<h2>{0}</h2>", "<blockquote>{0}</blockquote>", "<ul><li>{0}</li><li>{0}</li></ul>",
             '<p>{0} <a href="/x">{0}</a> {0}</p>', "<pre>{0}</pre>", "<table><tr><td>{0}</td><td>{0}</td></tr></table>")
    return "".join(draw.choice(kinds).format(_words(draw, 1, draw.choice((3, 12, 80)))) for _ in range(draw.randint(1, most)))


def _surrounding(draw: random.Random) -> str:
    links = "".join(f'<li><a href="/{i}">{_words(draw, 1, 4)}</a></li>' for i in range(draw.randint(2, 8)))
    inner = draw.choice((f"<ul>{links}</ul>", links, _words(draw, 2, 25), _paragraphs(draw, 4), f"<p>{_words(draw, 2, 60)}</p>", f"&copy; {_words(draw, 1, 12)}"))
    if draw.random() < 0.5:
        return _named(draw, AROUND_NAMES, inner)
    return draw.choice(AROUND).format(inner, _words(draw, 1, 2))


def labelled_pages(count: int = 400, seed: int = 7) -> list[str]:
    """Pages whose main text lies between ``<!--main-->`` and ``<!--/main-->``."""
    draw, pages = random.Random(seed), []
    for _ in range(count):
        title = f"<h1>{_words(draw, 1, 12)}</h1>"
        text = "<!--main-->" + title + _paragraphs(draw, 10) + "<!--/main-->"
        inner = text + (_surrounding(draw) if draw.random() < 0.25 else "")
        before, after = ("".join(_surrounding(draw) for _ in range(draw.randint(0, 4))) for _ in range(2))
        article = _named(draw, ARTICLE_NAMES, inner) if draw.random() < 0.3 else draw.choice(ARTICLE).format(inner)
        body = f"{before}{article}{after}"
        pages.append(f"<html><head><title>{_words(draw, 1, 9)}</title></head><body>{body}</body></html>")
    return pages
