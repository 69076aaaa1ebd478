"""Scanning markup from left to right, in time proportional to its length however broken it is."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: Elements whose content is never text of the page. Without an end tag the first ones hide the
#: rest of the page, as in a browser, the others nothing.
_HIDES_REST = frozenset("script style textarea title".split())
HIDDEN = _HIDES_REST | frozenset("noscript template select iframe svg object".split())
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>\"']*+)")
_QUOTE_OR_END = re.compile(r"[>\"']")


class Ahead:
    """The next match of a pattern from a place that only moves forward. It is searched for
    again only once it is passed, and never after none was left."""

    def __init__(self, pattern: str | bytes, text: str | bytes):
        self.find, self.text = re.compile(pattern, re.I).search, text
        self.found = self.find(text)

    def __call__(self, place: int) -> re.Match | None:
        if self.found and self.found.start() < place:
            self.found = self.find(self.text, place)
        return self.found


def tags(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start, end, lower-case name, whether it is an end tag, and attributes of each tag.
    What is no text has an empty name: comments, declarations, hidden elements with their
    content, and buttons that end before the next one starts."""
    ahead: dict[str, Ahead] = {}

    def following(pattern: str, place: int) -> re.Match | None:
        if pattern not in ahead:
            ahead[pattern] = Ahead(pattern, page)
        return ahead[pattern](place)

    at, quotes = 0, True
    while (start := page.find("<", at)) >= 0 and (bracket := following(">", start)):
        if page.startswith("<!--", start):
            end = following("-->", start + 4)
            at = end.end() if end else len(page)
            yield start, at, "", False, ""
            continue
        tag = _TAG.match(page, start)
        if not tag:
            at = bracket.end() if page[start + 1] in "!?" else start + 1
            if at > start + 1:
                yield start, at, "", False, ""
            continue
        # The tag ends at the first bracket outside quotes. If one pair of quotes turns out
        # broken, quotes count as other characters from there on.
        stop = tag.end()
        while quotes and (mark := _QUOTE_OR_END.search(page, stop)) and mark[0] != ">":
            close = page.find(mark[0], mark.end())
            quotes = close >= 0
            stop = close + 1
        if quotes and mark:
            at = mark.end()
        else:
            quotes, at = False, bracket.end()
        name, attributes = tag[2].lower(), page[tag.start(3):at - 1]
        if not tag[1]:
            if name in HIDDEN and not (name == "svg" and attributes.endswith("/")):
                end = following(rf"</{name}\s*>", at)
                if end or name in _HIDES_REST:
                    at, name = end.end() if end else len(page), ""
            elif name == "svg":
                name = ""
            elif name == "button":
                end, other = following(r"</button\s*>", at), following(r"<button[\s/>]", at)
                if end and not (other and other.start() < end.start()):
                    at, name = end.end(), ""
        yield start, at, name, bool(tag[1]), attributes


def without_markup(page: bytes) -> bytes:
    """A page's UTF-8 text, with a space for each tag, comment, script, style and head."""
    # Beyond the last bracket nothing is a tag.
    stop = page.rfind(b">") + 1
    ends = {name: Ahead(rb"</" + name + rb"\s*>", page) for name in (b"script", b"style", b"head")} | {b"!--": Ahead(rb"-->", page)}
    parts, at = [], 0
    for tag in _ANY.finditer(page, 0, stop):
        if tag.start() < at:
            continue
        parts.append(page[at:tag.start()])
        end = ends[tag[1].lower()](tag.end(1)) if tag[1] else None
        at = end.end() if end else tag.end()
    return b" ".join([*parts, page[at:]])


_ANY = re.compile(rb"<(?:(script\b|style\b|head\b|!--))?[^>]*>", re.I)
