"""Web pages made up for training: invented words in common layouts, with every element labelled.

An element that belongs to the main text carries the attribute ``data-main``.
"""

from __future__ import annotations

import random

#: How sites name the parts around their main text: (tag, class or id).
AROUND = {
    "menu": [("nav", ""), ("nav", "main-nav"), ("div", "menu"), ("ul", "navigation"), ("div", "breadcrumbs"), ("div", "topbar nav")],
    "head": [("header", ""), ("header", "site-header"), ("div", "header"), ("div", "masthead"), ("div", "banner")],
    "side": [("aside", ""), ("div", "sidebar"), ("div", "widget"), ("div", "related-posts"), ("section", "recommended")],
    "ad": [("div", "ad"), ("div", "ads sponsored"), ("aside", "promo"), ("div", "advert"), ("section", "advertisement")],
    "notice": [("div", "cookie-notice"), ("div", "notice"), ("div", "consent popup"), ("div", "newsletter subscribe"), ("div", "alert")],
    "form": [("form", ""), ("form", "search"), ("form", "login"), ("div", "signup form")],
    "comments": [("div", "comments"), ("section", "comment-list"), ("div", "responses"), ("ol", "commentlist"), ("section", "discussion")],
    "foot": [("footer", ""), ("footer", "site-footer"), ("div", "footer"), ("div", "copyright"), ("div", "legal")],
    "share": [("div", "share-buttons"), ("ul", "social"), ("div", "tags"), ("div", "author-bio")],
}
MAIN = [("article", ""), ("article", "post"), ("main", ""), ("div", "content"), ("div", "article-body"), ("div", "entry-content"), ("section", "story"), ("div", ""), ("td", "")]


def make_page(rng: random.Random) -> str:
    """One page; its pieces come in the usual order, each of them on some pages only."""
    words = ["".join(rng.choices("aeinorstldhu", k=rng.randint(2, 9))) for _ in range(150)]
    say = lambda a, b: " ".join(rng.choices(words, k=rng.randint(a, b)))
    text = lambda a, b: " ".join(f"{say(4, 16).capitalize()}." for _ in range(rng.randint(a, b)))

    def tag(name: str, kind: str, inner: str, main: bool = False) -> str:
        named = f' {rng.choice(("class", "class", "id"))}="{kind}"' if kind else ""
        return f"<{name}{named}{' data-main' if main else ''}>{inner}</{name}>"

    def links(item: str = "li") -> str:
        return "".join(f'<{item}><a href="/{k}">{say(1, 3)}</a></{item}>' for k in range(rng.randint(2, 9)))

    def around(kind: str) -> str:
        name, token = rng.choice(AROUND[kind])
        inner = {
            "menu": lambda: links() if name == "ul" else f"<ul>{links()}</ul>",
            "head": lambda: f"<h1>{say(1, 3)}</h1><p>{say(2, 6)}</p>" if rng.random() < 0.5 else f"<a href='/'>{say(1, 3)}</a>",
            "side": lambda: f"<h3>{say(1, 3)}</h3>" + (f"<ul>{links()}</ul>" if rng.random() < 0.6 else f"<p>{text(1, 3)}</p>"),
            "ad": lambda: text(1, 3) if rng.random() < 0.6 else f"<p>{text(1, 2)}</p><a href='/x'>{say(1, 3)}</a>",
            "notice": lambda: f"<p>{text(1, 3)}</p><button>{say(1, 2)}</button>",
            "form": lambda: f"<label>{say(1, 3)}</label><input name='q'><button>{say(1, 2)}</button>",
            "comments": lambda: f"<h3>{say(1, 2)}</h3>" + "".join(f"<div class='comment'><b>{say(1, 2)}</b><p>{text(1, 5)}</p></div>" for _ in range(rng.randint(1, 5))),
            "foot": lambda: f"&copy; {say(1, 3)} &middot; {text(1, 2)}" if rng.random() < 0.6 else f"<p>{text(1, 2)}</p><ul>{links()}</ul>",
            "share": lambda: f"<span>{say(1, 3)}</span>" if name != "ul" else links(),
        }[kind]()
        return tag(name, token, inner)

    maybe = lambda kind, chance: around(kind) if rng.random() < chance else ""
    parts = [tag("h1", "", say(3, 12), True)] if rng.random() < 0.85 else []
    for _ in range(rng.choice((1, 2, 4, 8, 16))):
        kind = rng.random()
        if kind < 0.75:
            parts.append(tag("p", "", text(1, 8) if rng.random() < 0.85 else say(1, 12), True))
        elif kind < 0.83:
            parts.append(tag(rng.choice(("h2", "h3")), "", say(1, 7), True))
        elif kind < 0.90:
            parts.append(tag("ul", "", "".join(tag("li", "", say(2, 15), True) for _ in range(rng.randint(2, 6))), True))
        elif kind < 0.95:
            parts.append(tag("blockquote", "", text(1, 3), True))
        else:
            parts.append(around(rng.choice(("ad", "share", "side", "notice"))))
    name, token = rng.choice(MAIN)
    main = tag(name, token, "".join(parts) + maybe("share", 0.2) + maybe("comments", 0.1), True)
    body = maybe("notice", 0.2) + maybe("head", 0.4) + maybe("menu", 0.8) + maybe("form", 0.2) + maybe("ad", 0.4) + maybe("side", 0.2)
    body += main + maybe("share", 0.2) + maybe("comments", 0.35) + maybe("side", 0.35) + maybe("ad", 0.2) + maybe("notice", 0.1) + maybe("foot", 0.9)
    wrapped = f"<div class='{rng.choice(('page', 'wrapper', 'container'))}' data-main>{body}</div>" if rng.random() < 0.3 else body
    return f"<!DOCTYPE html><html><head><title>{say(2, 6)}</title><style>p{{margin:0}}</style></head><body data-main>{wrapped}</body></html>"
