"""Invented web pages whose main text is known, to train the block labeller.

Each page is put together from parts that real pages have: an article with
headings, paragraphs, lists, quotes and tables; and around or inside it menus,
headers, footers, sidebars, notices, adverts, forms and reader comments.  Names
of classes, nesting, order and wording vary; words are made up at random, so the
labeller learns from layout and from the few telling phrases below.
"""

from __future__ import annotations

import html
from random import Random

# Starts the text of a block that belongs to the article.
MAIN = "\ue000"

# Class names and ids by part, with the elements that stand for it by themselves.
PARTS = {
    "menu": ("nav", "nav navbar navigation menu topnav breadcrumb breadcrumbs tabs toolbar pagination pager toc links dropdown"),
    "header": ("header", "header masthead topbar branding logo tagline hero head site"),
    "footer": ("footer", "footer colophon bottom copyright legal credits imprint foot"),
    "side": ("aside", "sidebar aside widget related recommended rail popular trending tags author bio teaser more secondary"),
    "notice": ("dialog", "cookie cookies consent notice gdpr alert banner popup modal overlay message warning privacy paywall announcement"),
    "advert": ("ins", "ad ads advert advertisement adverts sponsor sponsored promo promotion adslot commercial"),
    "form": ("form", "form search subscribe newsletter signup login contact register subscription"),
    "comments": ("section", "comments comment reply replies respond discussion thread feedback responses disqus commentlist reader"),
    "share": ("menu", "share social sharing follow buttons tools actions"),
}
ARTICLE = "content article post entry story text body articlebody postcontent prose markdown maincontent"
NEUTRAL = "wrap wrapper container row col inner outer box block item list page group left right top section grid layout"
PHRASES = {
    "menu": "Home|About|Contact|News|Startseite|Über uns|Accueil|Inicio|Next|Previous",
    "header": "Daily News|Welcome|Log in|Skip to content|Your source for news",
    "footer": "© 2024|All rights reserved.|Privacy policy|Terms of use|Impressum|Mentions légales|Aviso legal|Powered by",
    "side": "Related articles|Most read|You may also like|About the author|Tags|Recent posts|Mehr zum Thema|À lire aussi",
    "notice": "We use cookies to improve this site.|Accept all|Diese Seite verwendet Cookies.|Ce site utilise des cookies.|Got it|Sign in to read on",
    "advert": "Advertisement|Sponsored|Buy now|Anzeige|Publicité|Publicidad|Special offer",
    "form": "Subscribe to our newsletter|Your email|Search|Send|Name|Password|Leave a message",
    "comments": "Comments|Leave a reply|3 comments|Kommentare|Commentaires|Reply|says:|Great article, thanks!|I do not agree.",
    "share": "Share|Tweet|Facebook|Print|Follow us|Teilen|Partager",
}
# Signs that stand after every word of some pages.
DECORATIONS = [" |", "%%%", "$$$", "###", "&&&", "***", " -", " /", ",", "=", " •", ";"]
LETTERS = "aeiouäéóüaeioubcdfghjklmnpqrstvwxyzßñç"


class Page:
    """One page under construction."""

    def __init__(self, seed: int):
        self.random = pick = Random(seed)
        self.vocabulary = ["".join(pick.choices(LETTERS, k=pick.randint(1, 10))) for _ in range(250)]
        self.sign = pick.choice(DECORATIONS) if pick.random() < 0.2 else ""

    def likely(self, chance: float) -> bool:
        return self.random.random() < chance

    def words(self, least: int, most: int) -> str:
        pick = self.random
        # The first words of the vocabulary are the most frequent.
        made = [self.vocabulary[int(250 * pick.random() ** 3)] + self.sign for _ in range(pick.randint(least, most))]
        return html.escape((", " if pick.random() < 0.2 else " ").join(made).capitalize() + pick.choice([".", ".", ".", "", "?", "***"]))

    def named(self, names: str, tag: str = "div", chance: float = 1.0) -> tuple[str, str]:
        """Opening and closing tags with a class or id made from one of ``names``."""
        pick, name = self.random, self.random.choice(names.split())
        if pick.random() < 0.5:
            more = pick.choice(NEUTRAL.split())
            name = pick.choice([f"{name}-{more}", f"{more}-{name}", f"{name}_{more}", f"{name} {more}", f"{name}{more.capitalize()}", f"{name}-{pick.randint(1, 99)}"])
        mark = f' {pick.choice(["class", "class", "id"])}="{name}"' if pick.random() < chance else ""
        return f"<{tag}{mark}>", f"</{tag}>"

    def part(self, kind: str, inside: str) -> str:
        """Content of a part in an element of its own, maybe nested."""
        tag, names = PARTS[kind]
        own = self.likely(0.5)
        # A section says nothing by itself.
        first, last = self.named(names, tag if own else self.random.choice(["div", "div", "section", "ul", "aside"]), 0.4 if own and tag != "section" else 1.0)
        if self.likely(0.3):
            start, end = self.named(NEUTRAL, chance=0.7)
            inside = start + inside + end
        return first + inside + last

    def phrase(self, kind: str, least: int = 1, most: int = 6) -> str:
        return self.random.choice(PHRASES[kind].split("|")) if self.likely(0.4) else self.words(least, most)

    def links(self, kind: str) -> str:
        items = [f'<a href="/{i}">{self.phrase(kind)}</a>' for i in range(self.random.randint(1, 8))]
        return f"<ul>{''.join(f'<li>{i}</li>' for i in items)}</ul>" if self.likely(0.6) else " | ".join(items)

    def clutter(self, kind: str) -> str:
        """A part that does not belong to the article."""
        pick = self.random
        prose = "".join(f"<p>{self.words(3, 60)}</p>" for _ in range(pick.randint(1, 3)))
        if kind in ("menu", "share"):
            inside = self.links(kind)
        elif kind == "comments":
            one = lambda: pick.choice(["<h4>{0}</h4><p>{1}</p>", "<li><b>{0}</b> <p>{1}</p></li>", "<div>{1}</div>", "<p>{1}</p>", "<article><p>{1}</p></article>"])
            said = (one().format(self.phrase(kind, 1, 2), self.words(2, 80)) for _ in range(pick.randint(1, 6)))
            if self.likely(0.5):
                said = (self.named("comment reply response", pick.choice(["div", "li"])) for _ in range(pick.randint(1, 5)))
                said = (first + f"<p>{self.words(2, 80)}</p>" + last for first, last in said)
            inside = (f"<h3>{self.phrase(kind)}</h3>" if self.likely(0.6) else "") + "".join(said)
        elif kind == "form":
            inside = f"<label>{self.phrase(kind)}</label><input><button>{self.phrase(kind, 1, 2)}</button>" + (prose if self.likely(0.3) else "")
        elif self.likely(0.35):
            inside = prose
        elif self.likely(0.5):
            inside = self.phrase(kind, 1, 30)
        else:
            heading = f"<h{(level := pick.randint(1, 4))}>{self.phrase(kind)}</h{level}>"
            inside = heading + (self.links(kind) if self.likely(0.6) else prose)
        return self.part(kind, inside)

    def paragraph(self) -> str:
        """One block of the article, or a few that belong together."""
        pick = self.random
        text = lambda least=1, most=90: MAIN + self.words(least, most)
        roll = pick.random()
        if roll < 0.62:
            inside = text(1, pick.choice([3, 20, 90, 250]))
            if self.likely(0.2):
                inside += f' <a href="/x">{self.words(1, 5)}</a> {self.words(1, 9)}'
            return pick.choice([f"<p>{inside}</p>"] * 4 + [f"<p>{inside}", f"<p><b>{inside}<br>", f"<div>{inside}</div>"])
        if roll < 0.75:
            return f"<h{(level := pick.choice('2234'))}>{text(1, 9)}</h{level}>"
        if roll < 0.87:
            return "<ul>" + "".join(f"<li>{text(1, 25)}</li>" for _ in range(pick.randint(1, 6))) + "</ul>"
        if roll < 0.93:
            return f"<blockquote><p>{text(3, 40)}</p></blockquote>"
        if roll < 0.96:
            return f"<pre>{text(3, 30)}</pre>"
        return "<table>" + "".join(f"<tr><td>{text(1, 4)}</td><td>{text(1, 4)}</td></tr>" for _ in range(pick.randint(1, 4))) + "</table>"

    def article(self) -> str:
        pick = self.random
        title = f"<h1>{MAIN}{self.words(1, 12)}</h1>" if self.likely(0.85) else ""
        blocks = [self.paragraph() for _ in range(pick.choice([1, 2, 4, 8, 14]))]
        for kind in ("advert", "share", "notice", "side", "form"):
            if self.likely(0.2):
                blocks.insert(pick.randint(0, len(blocks)), self.clutter(kind))
        if title and self.likely(0.15):
            title = f"<header>{title}</header>"
        inside = title + "".join(blocks)
        if self.likely(0.12):
            inside += self.clutter("comments")
        if self.likely(0.5):
            first, last = self.named(ARTICLE, chance=0.85)
            inside = first + inside + last
        tag = pick.choice(["article", "article", "main", "div", "section"])
        first, last = self.named(ARTICLE, tag, 0.3 if tag in ("article", "main") else 0.9)
        return first + inside + ("" if self.likely(0.05) else last)

    def build(self) -> str:
        pick, have = self.random, lambda kind, chance: [self.clutter(kind)] if self.likely(chance) else []
        before = have("menu", 0.7) + have("header", 0.6) + have("notice", 0.3) + have("advert", 0.4) + have("menu", 0.15) + have("side", 0.25) + have("form", 0.15)
        if self.likely(0.3):
            pick.shuffle(before)
        after = have("share", 0.25) + have("advert", 0.15) + have("comments", 0.4) + have("side", 0.4) + have("form", 0.25) + have("notice", 0.2)
        if self.likely(0.5):
            pick.shuffle(after)
        body = before + [self.article()] + after + have("footer", 0.8) + have("notice", 0.1)
        inside = "".join(body)
        for _ in range(pick.choice([0, 0, 1, 2])):
            first, last = self.named(NEUTRAL, chance=0.8)
            inside = first + inside + last
        title = f"<head><title>{self.words(1, 12)}</title></head>" if self.likely(0.9) else ""
        return f"<!DOCTYPE html><html>{title}<body>{inside}</body></html>"


def labelled_page(seed: int) -> str:
    """The page of a seed; its article's blocks start with ``MAIN``."""
    return Page(seed).build()
