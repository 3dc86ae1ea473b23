"""Labelled training pages: common page layouts filled with invented words."""

from __future__ import annotations

from random import Random

MAIN = "data-main"  # marks the blocks of main text; never a feature
CONTAINERS = ("<article>", "<main>", '<div class="post-content">', '<div id="content">', '<section class="entry-body">',
              '<div class="article-text">', '<div class="story">', '<div role="main">')
BOXES = {
    "menu": ("<nav>", '<div class="menu">', '<ul class="main-navigation">', '<div id="navbar" role="navigation">'),
    "header": ("<header>", '<div id="header">', '<div class="site-header masthead">'),
    "footer": ("<footer>", '<div class="footer">', '<div id="page-footer">'),
    "sidebar": ("<aside>", '<div class="sidebar">', '<div class="widget-area">', '<div id="right-rail">'),
    "notice": ('<div class="cookie-notice">', '<div id="consent-banner">', '<div class="alert newsletter">', '<div class="notice">'),
    "advert": ('<div class="ad">', '<div class="advert sponsored">', '<div id="promo">', '<div class="ads-slot">'),
    "form": ("<form>", '<form class="search">', '<form id="login">'),
    "related": ('<div class="related">', '<ul class="share-links">', '<div class="breadcrumbs">', '<div class="tags">'),
    "comments": ('<section class="comments">', '<div id="disqus_thread">', '<ol class="comment-list">', '<div class="replies">'),
}


def _close(tag: str) -> str:
    return f"</{tag[1:].split()[0].rstrip('>')}>"


def _words(random: Random, least: int, most: int) -> str:
    return " ".join("".join(random.choices("abcdefghilmnoprstu", k=random.randint(2, 9)))
                    for _ in range(random.randint(least, most))).capitalize() + random.choice((".", ".", "", "!", "?"))


def _box(random: Random, kind: str) -> str:
    """A part of the page that isn't main text."""
    tag = random.choice(BOXES[kind])
    if kind in ("menu", "related") or random.random() < 0.3:
        item = "li" if "ul" in tag or random.random() < 0.5 else "div"
        inside = "".join(f'<{item}><a href="/x">{_words(random, 1, 4)}</a></{item}>' for _ in range(random.randint(2, 12)))
    elif kind == "comments":
        inside = "".join(f"<div><p>{_words(random, 1, 60)}</p></div>" for _ in range(random.randint(1, 8)))
    else:
        inside = "".join(f"<p>{_words(random, 1, 40)}</p>" for _ in range(random.randint(1, 3)))
        inside = inside if random.random() < 0.5 else _words(random, 1, 50)
    return f"{tag}{inside}{_close(tag)}"


def _block(random: Random) -> str:
    """A block of main text."""
    text = _words(random, *random.choice(((1, 4), (5, 40), (20, 150), (20, 150))))
    if random.random() < 0.15:
        text = f'<a href="/y">{_words(random, 1, 3)}</a> {text}'
    tag = random.choice(("p",) * 12 + ("h2", "h3", "blockquote", "pre", "div", "li", "td"))
    wrap = {"li": "<ul>{}</ul>", "td": "<table><tr>{}</tr></table>"}.get(tag, "{}")
    return wrap.format(f"<{tag} {MAIN}>{text}</{tag}>")


def page(random: Random) -> str:
    """One page with its main text marked."""
    blocks = [f"<h1 {MAIN}>{_words(random, 2, 10)}</h1>"] * (random.random() < 0.8)
    blocks += [_block(random) for _ in range(random.choice((1, 2, 5, 10, 25)))]
    for kind in random.sample(("advert", "related", "notice", "form", "comments"), random.randint(0, 2)):
        blocks.insert(len(blocks) if kind == "comments" else random.randint(0, len(blocks)), _box(random, kind))
    tag = random.choice(CONTAINERS)
    body = f"{tag}{''.join(blocks)}{_close(tag)}"
    before = [_box(random, kind) for kind in ("notice", "header", "menu", "advert", "sidebar", "related") if random.random() < 0.5]
    after = [_box(random, kind) for kind in ("related", "comments", "sidebar", "advert", "form", "footer") if random.random() < 0.5]
    inside = "".join((*before, body, *after))
    for wrapper in random.sample(('<div id="page">', '<div class="wrapper">', "<div>"), random.randint(0, 2)):
        inside = f"{wrapper}{inside}{_close(wrapper)}"
    return f"<html><head><title>{_words(random, 2, 6)}</title></head><body>{inside}</body></html>"


def pages(count: int, seed: int) -> list[str]:
    random = Random(seed)
    return [page(random) for _ in range(count)]
