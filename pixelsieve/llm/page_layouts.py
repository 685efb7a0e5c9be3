"""Made-up pages of many layouts with their main text, to train the page model.

The words are random, so the model learns from markup and shape only.
"""

from __future__ import annotations

import random

#: Names that sites give to parts of a page, by the element that usually carries them.
PARTS = {
    "nav": ["nav", "menu", "navbar", "breadcrumb", "breadcrumbs", "topnav", "navigation", "pagination", "toc"],
    "header": ["header", "masthead", "site header", "topbar", "page header", "banner", "branding", "logo"],
    "footer": ["footer", "site footer", "bottom", "copyright", "legal", "colophon"],
    "aside": ["sidebar", "related", "widget", "aside", "recommended", "popular", "trending", "more stories", "tags"],
    "div": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner ad", "sponsor", "adsense",
            "cookie", "cookie notice", "consent", "notice", "alert", "popup", "modal", "gdpr", "disclaimer",
            "newsletter", "subscribe", "signup", "share", "social", "sharing", "follow"],
    "section": ["comments", "comment", "comment list", "responses", "discussion", "replies", "disqus", "reader comments"],
    "form": ["search", "login", "form", "contact", "subscribe form", "comment form"],
}
MAIN = [("article", ""), ("article", "post"), ("main", ""), ("main", "content"), ("div", "content"), ("div", "article body"),
        ("div", "entry content"), ("div", "post content"), ("section", "article"), ("div", "story"), ("div", "main text"), ("div", "")]


def _words(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choices(["ka", "to", "mi", "ren", "sul", "da", "e"], k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))]
    return " ".join(words)


def _boilerplate(rng: random.Random, element: str) -> str:
    name = rng.choice(PARTS[element])
    tag = rng.choice([element, element, "div"])
    attribute = "" if tag == element != "div" and rng.random() < 0.5 else rng.choice(
        [f' class="{name}"', f' id="{name.replace(" ", "-")}"', f' class="{name.replace(" ", "_")} x{rng.randint(1, 9)}"'])
    if element == "section":
        inner = "".join(f'<{t} class="comment"><p>{_words(rng, 3, 60)}</p></{t}>' for t in ["div"] * rng.randint(1, 5))
    elif element in ("nav", "aside", "footer") and rng.random() < 0.7:
        inner = "<ul>" + "".join(f'<li><a href="/x">{_words(rng, 1, 6)}</a></li>' for _ in range(rng.randint(2, 9))) + "</ul>"
    elif element == "form":
        inner = f"<label>{_words(rng, 1, 4)}</label><input><button>{_words(rng, 1, 2)}</button>"
    else:
        inner = rng.choice(["{}", "<p>{}</p>", "<span>{}</span>", "<h3>{}</h3><p>{}</p>"]).replace("{}", _words(rng, 2, 40))
    return f"<{tag}{attribute}>{inner}</{tag}>"


def _content(rng: random.Random) -> str:
    parts = [f"<h1>{_words(rng, 2, 12)}</h1>"] if rng.random() < 0.9 else []
    for _ in range(rng.randint(1, 12)):
        text = _words(rng, 1, 120)
        parts.append(rng.choices([
            f"<p>{text}</p>", f"<p>{text} <a href='/y'>{_words(rng, 1, 4)}</a> {_words(rng, 1, 9)}</p>", f"<p><b>{text}<br>",
            f"<h2>{_words(rng, 1, 8)}</h2><p>{text}</p>", f"<blockquote><p>{text}</p></blockquote>", f"<pre>{text}</pre>",
            "<ul>" + "".join(f"<li>{_words(rng, 1, 20)}</li>" for _ in range(3)) + "</ul>",
            f"<table><tr><td>{_words(rng, 1, 5)}</td><td>{_words(rng, 1, 5)}</td></tr></table>"], [8, 2, 1, 2, 1, 1, 1, 1])[0])
    return "".join(parts)


def labelled_page(rng: random.Random) -> str:
    """A page whose main text lies in elements marked ``data-main``, with boilerplate around and sometimes inside it."""
    before = [_boilerplate(rng, e) for e in ("header", "nav", "div", "form") if rng.random() < 0.6]
    after = [_boilerplate(rng, e) for e in ("aside", "section", "div", "footer", "form") if rng.random() < 0.6]
    tag, name = rng.choice(MAIN)
    attribute = f' class="{name}"' if name else ""
    body = f'<{tag}{attribute} data-main="1">'
    for _ in range(rng.choice([1, 1, 2])):
        body += _content(rng) + (_boilerplate(rng, rng.choice(["div", "aside", "section", "nav"])) if rng.random() < 0.4 else "")
    body += f"</{tag}>"
    wrap = rng.choice(["{}", '<div class="wrapper">{}</div>', '<div id="page"><div class="container">{}</div></div>'])
    return f"<html><head><title>{_words(rng, 1, 9)}</title></head><body>" + wrap.replace("{}", "".join([*before, body, *after])) + "</body></html>"


def labelled_pages(n: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [labelled_page(rng) for _ in range(n)]
