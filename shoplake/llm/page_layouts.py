"""Made-up page layouts with known main text, to train the extractor on.

Pages differ in how they mark their parts: by element names, by classes or ids, or
hardly at all. Each part's elements carry the answer in a ``data-main`` attribute, which
the features never see. The texts are random words; only their measures matter.
"""

from __future__ import annotations

import random

MAIN = ["article", "main", "section class=article-body", "div class=post-content", "div id=content", "div class=entry-content",
        "div class=story-text", "div role=main", "div class=c7"]
#: Parts that are not main text: where they stand, how pages mark them, and what fills them.
ASIDE = [
    ("before", ["nav", "div class=menu", "ul id=navigation", "div class=breadcrumbs", "div role=navigation"], "links"),
    ("before", ["header", "div class=site-header", "div id=masthead"], "short"),
    ("both", ["div class=ad", "div class=advert", "div class=sponsored", "aside class=promo", "div id=banner-ad"], "text"),
    ("both", ["div class=cookie-notice", "div id=consent", "div class=notice", "div role=alert"], "text"),
    ("both", ["aside", "div class=sidebar", "div class=widget", "div class=related"], "links"),
    ("within", ["div class=ad", "div class=share", "aside class=related", "div class=newsletter", "form class=signup"], "text"),
    ("after", ["form", "form class=search", "div class=login-form"], "short"),
    ("after", ["section id=comments", "div class=comments", "div class=reader-comments", "ol class=comment-list"], "comments"),
    ("after", ["footer", "div class=site-footer", "div id=footer"], "text"),
]


def _words(random_: random.Random, most: int) -> str:
    words = ["".join(random_.choices("etaoinshrdlu", k=random_.randint(1, 9))) for _ in range(random_.randint(1, most))]
    return " ".join(w + random_.choice(["", "", "", "", "", ",", "."]) for w in words) + random_.choice([".", "", " &amp; more"])


def _part(random_: random.Random, head: str, inner: str, main: bool) -> str:
    name, _, rest = head.partition(" ")
    marks = "".join(f' {k}="{v}"' for k, _, v in [x.partition("=") for x in rest.split()])
    return f'<{name}{marks} data-main="{int(main)}">{inner}</{name}>'


def _filled(random_: random.Random, kind: str) -> str:
    if kind == "links":
        return "<ul>" + "".join(f'<li><a href="/x">{_words(random_, 4)}</a></li>' for _ in range(random_.randint(2, 12))) + "</ul>"
    if kind == "comments":
        return "".join(f"<div><b>{_words(random_, 2)}</b><p>{_words(random_, 60)}</p></div>" for _ in range(random_.randint(1, 6)))
    text = _words(random_, 5 if kind == "short" else 40)
    return random_.choice([text, f"<p>{text}</p>", f"<p>{text}</p><button>{_words(random_, 2)}</button>"])


def made_up_page(seed: int) -> str:
    """One page. The same seed gives the same page."""
    random_ = random.Random(seed)
    heading = random_.choice(["<h1>{}</h1>", "<h1>{}</h1>", "<h2>{}</h2>", "<header><h1>{}</h1></header>", "<header><h2>{}</h2><p>{}</p></header>"])
    blocks = [heading.format(_words(random_, 12), _words(random_, 6))] if random_.random() < 0.7 else []
    for _ in range(random_.choice([1, 1, 3, 8, 20])):
        text = _words(random_, random_.choice([3, 30, 120]))
        blocks.append(random_.choice([f"<p>{text}</p>"] * 6 + [f"<p><b>{text}<br>", f"<h2>{text[:40]}</h2>", f"<blockquote>{text}</blockquote>",
                                                             f"<ul><li>{text}</li><li>{text[:30]}</li></ul>", f"<div>{text}</div>",
                                                             f'<p>{text} <a href="/y">{_words(random_, 5)}</a></p>',
                                                             f"<table><tr><td>{text[:30]}</td><td>{text[:9]}</td></tr></table>"]))
    if random_.random() < 0.15:  # several short articles instead of one
        blocks = [f"<article>{b}</article>" for b in blocks]
    around = {"before": [], "after": []}
    often = random_.choice([0.0, 0.3, 0.5, 0.6])
    for where, heads, kind in ASIDE:
        if random_.random() < often:
            part = _part(random_, random_.choice(heads), _filled(random_, kind), False)
            if where == "within":
                blocks.insert(random_.randint(0, len(blocks)), part)
            else:
                around[random_.choice(["before", "after"]) if where == "both" else where].append(part)
    main = _part(random_, random_.choice(MAIN), "".join(blocks), True)
    body = "".join(around["before"]) + main + "".join(around["after"])
    wrap = random_.choice(["{}", "{}", "<div id=page>{}</div>", "<div class=wrapper><div class=row>{}</div></div>"])
    return f"<html><body>{wrap.format(body)}</body></html>"
