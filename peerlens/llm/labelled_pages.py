"""Web pages labelled for training: elements of the article carry the attribute ``data-main``.

The pages are made up for this purpose; their words mean nothing. They combine the
ways in which sites usually mark up an article and what surrounds it: semantic
elements, or plain ones with class names, or neither. Boxes stand anywhere, also
just before an article's last lines, and whole pages may be wrapped.
"""

from __future__ import annotations

import random

# Class names and ids that sites commonly give to articles, and to each kind of box.
ARTICLE = "article body content entry main page post prose single story text".split()
MENU = "breadcrumb breadcrumbs categories menu nav navbar navigation pagination tabs tags toc toolbar".split()
TOP = "banner branding header hero logo masthead site title top topbar".split()
BOTTOM = "bottom colophon copyright credits footer imprint legal".split()
SIDE = "aside column left panel rail right secondary sidebar sidenav widget widgets".split()
ADVERT = "ad ads adsbygoogle adslot advert advertisement advertorial dfp gpt partner promo promoted promotion sponsor sponsored taboola".split()
NOTICE = "alert announcement banner consent cookie cookies disclaimer gdpr message modal notice notification overlay paywall popup privacy toast warning".split()
SIGN_UP = "donate form login mailing newsletter optin register search signup subscribe subscription survey".split()
MORE = "also latest links more popular read recent recommended related share sharing social teaser trending".split()
COMMENTS = "comment commentlist comments discussion disqus feedback reactions replies reply respond responses reviews thread".split()
# Words that go with any of them.
AROUND = "area bar block box clearfix col container group holder inner item list outer row section widget wrap wrapper".split()

# A kind of box: its class names, its semantic elements and what it holds. {s} is a
# sentence, {p} a paragraph, {l} links in a list, {w} a few words.
_BOXES = {
    "menu": (MENU, ("nav",), ("<ul>{l}</ul>", "<ul>{l}</ul>", "{w}", "<a href='/'>{w}</a> <a href='/x'>{w}</a>", "<p>{w}</p>", "<ul><li>{w}</li></ul>")),
    "top": (TOP, ("header",), ("<h2>{w}</h2><p>{s}</p>", "<a href='/'>{w}</a>", "<p>{s}</p>", "{w}")),
    "bottom": (BOTTOM, ("footer",), ("&copy; {w} &middot; {s}", "<p>{s}</p><ul>{l}</ul>", "<p>{s}</p>", "&copy; {s}")),
    "side": (SIDE, ("aside",), ("<h3>{w}</h3><p>{p}</p><ul>{l}</ul>", "<h3>{w}</h3><p>{s}</p>", "<p>{s}</p>", "{p}", "{s}")),
    "advert": (ADVERT, (), ("{s}", "<p>{s}</p>", "<a href='/x'>{s}</a>", "<h4>{w}</h4><p>{p}</p>", "{w}")),
    "notice": (NOTICE, ("dialog",), ("<p>{s}</p><button>{w}</button>", "{s}", "<p>{p}</p>", "<p>{s}</p>")),
    "sign-up": (SIGN_UP, ("form",), ("<p>{s}</p><button>{w}</button>", "<label>{w}</label><input><button>{w}</button>", "{s}", "<h3>{w}</h3><p>{s}</p>")),
    "more": (MORE, (), ("<h3>{w}</h3><ul>{l}</ul>", "<ul>{l}</ul>", "<p>{s}</p>", "{w}")),
    "comments": (
        COMMENTS,
        (),
        ("<h3>{w}</h3><p>{p}</p><p>{s}</p><p>{p}</p>", "<div><b>{w}</b><p>{p}</p></div><div><p>{s}</p></div>", "<ol><li><p>{p}</p></li><li><p>{s}</p></li></ol>", "{s}", "<p>{p}</p>"),
    ),
}
_BEFORE = ("menu", "menu", "top", "top", "notice", "advert", "sign-up", "side")
_INSIDE = ("advert", "advert", "side", "sign-up", "notice", "more", "menu")
_AFTER = ("comments", "comments", "side", "more", "bottom", "bottom", "notice", "advert", "sign-up")


def labelled_pages(n: int = 600, seed: int = 3) -> list[str]:
    """``n`` pages, the same for the same ``seed``."""
    draw = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join("".join(draw.choices("aeionrstlm", k=draw.randint(2, 9))) for _ in range(draw.randint(least, most)))

    def filled(part: str) -> str:
        links = "".join(f"<li><a href='/x'>{words(1, 3)}</a></li>" for _ in range(draw.randint(2, 7)))
        texts = {"s": words(4, 18).capitalize() + ".", "p": words(15, 90).capitalize() + ".", "w": words(1, 4), "l": links}
        return part.format(**texts)

    def named(names: list[str]) -> str:
        own = [draw.choice(names)] + draw.choices(AROUND, k=draw.choice((0, 0, 1, 2)))
        draw.shuffle(own)
        return f"{draw.choice(('class', 'class', 'id'))}='{draw.choice('- _').join(own)}'"

    def box(kind: str) -> str:
        names, elements, inside = _BOXES[kind]
        tag = draw.choice(elements) if elements and draw.random() < 0.5 else draw.choice(("div", "div", "section", "ul" if kind == "menu" else "div"))
        mark = named(names) if tag not in elements or draw.random() < 0.4 else ""
        return f"<{tag} {mark}>{filled(draw.choice(inside))}</{tag}>"

    def boxes(kinds: tuple[str, ...], most: int) -> str:
        return "".join(map(box, draw.choices(kinds, k=draw.randint(0, most))))

    def article() -> str:
        heading = f"<h1 data-main>{words(2, 12)}</h1>"
        body = [heading] if draw.random() < 0.8 else []
        short = draw.random() < 0.2  # a notice of a line or two
        for _ in range(1 if short else draw.randint(1, 14)):
            kind = draw.choices(("p", "li", "h2", "blockquote", "pre", "td"), (20, 2, 2, 1, 1, 1))[0]
            text = words(1, 4 if short else 120 if kind == "p" else 20).capitalize() + draw.choice((".", ".", ".", "", "?"))
            body.append(f"<{kind} data-main>{text}</{kind}>")
        for _ in range(draw.choice((0, 0, 1, 1, 2, 3))):
            body.insert(max(1, len(body) - draw.choice((0, 1, 1, 2, 3, 5))), box(draw.choice(_INSIDE)))
        if draw.random() < 0.15:
            body.append(box("comments"))
        text = "".join(body)
        for _ in range(draw.choice((1, 1, 1, 2))):
            tag = draw.choice(("article", "article", "main", "div", "div", "section"))
            mark = named(ARTICLE) if draw.random() < (0.8 if tag == "div" else 0.3) else ""
            text = f"<{tag} {mark}>{text}</{tag}>"
        return text

    pages = []
    for _ in range(n):
        page = boxes(_BEFORE, 4) + article() + boxes(_AFTER, 4)
        for _ in range(draw.choice((0, 0, 1, 3))):
            page = draw.choice(("<div {}>{}</div>", "<div {}>{}</div>", "<div {}>{}</div>", "<form {}>{}</form>")).format(named(AROUND + ["page", "site"]), page)
        pages.append(f"<html><body>{page}</body></html>")
    return pages
