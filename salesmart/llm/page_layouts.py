"""Labelled web pages to train text extraction on, written from layout patterns.

Every page is made up: invented words in the layouts that sites commonly use.  The label of a block
follows from the part of the layout that it was written into.
"""

from __future__ import annotations

import random

from salesmart.llm.html_text import Block, page_blocks

MAIN_PARTS = ["<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>",
              '<div class="content">{}</div>', '<div id="main-content">{}</div>', '<div class="post entry">{}</div>',
              '<section class="story">{}</section>', '<div class="article-body">{}</div>']
LINK_LISTS = ["<nav><ul>{}</ul></nav>", '<div class="menu"><ul>{}</ul></div>', '<div id="nav"><ul>{}</ul></div>',
              '<aside><ul>{}</ul></aside>', '<div class="sidebar related"><ul>{}</ul></div>', "<footer><ul>{}</ul></footer>"]
SIDE_PARTS = ["<header>{}</header>", '<div class="header">{}</div>', "<footer>{}</footer>", '<div class="footer">{}</div>',
              "<aside>{}</aside>", '<div class="sidebar">{}</div>', '<div class="ad">{}</div>', '<div class="ads banner">{}</div>',
              '<div class="sponsored promo">{}</div>', '<div class="advert advertisement">{}</div>',
              '<div class="cookie notice">{}</div>', '<div id="cookie-banner" class="consent">{}</div>',
              '<div class="newsletter popup">{}</div>', "<form><label>{}</label><button>Ok</button></form>",
              '<div class="share social">{}</div>', '<div class="breadcrumb">{}</div>', "<nav>{}</nav>"]
COMMENTS = ['<section class="comments">{}</section>', '<div id="comments">{}</div>', '<ol class="comment-list">{}</ol>',
            '<div class="comment reply">{}</div>']


class _Writer:
    """Writes invented sentences, none of them twice."""

    def __init__(self, pick: random.Random):
        self.pick, self.used = pick, set()

    def text(self, most: int) -> str:
        while True:
            words = ["".join(self.pick.choices(["ba", "ro", "ti", "en", "ul", "sa", "mor", "ke"], k=self.pick.randint(1, 4)))
                     for _ in range(self.pick.randint(1, most))]
            text = " ".join(words).capitalize() + self.pick.choice([".", ".", "", "", "!", "?", ":", "***"])
            if text not in self.used:
                self.used.add(text)
                return text


def labelled_page(pick: random.Random) -> tuple[list[Block], list[bool]]:
    """The blocks of one page and whether each is main text."""
    main: set[str] = set()
    write = _Writer(pick).text

    def story() -> str:
        parts = []
        for n in range(pick.randint(1, 9)):
            text = write(pick.choice([2, 12, 60]))
            main.add(text)
            tag = pick.choice(["h1", "h2"]) if n == 0 else pick.choice(["p"] * 8 + ["li", "blockquote", "h2", "pre", "td"])
            parts.append(f"<{tag}>{pick.choice(['', '', '<b>', '<a href=x>'])}{text}</{tag}>")
            if pick.random() < 0.08:
                parts.append(side())
        return "".join(parts)

    def side() -> str:
        if pick.random() < 0.4:
            items = "".join(f"<li><a href=x>{write(3)}</a></li>" for _ in range(pick.randint(2, 8)))
            return pick.choice(LINK_LISTS).format(items)
        inner = "".join(f"{t}{write(pick.choice([4, 15, 30]))}" for t in pick.choice([[""], ["<p>"], ["<p>", "<p>"]]))
        return pick.choice(SIDE_PARTS).format(inner)

    def comments() -> str:
        return pick.choice(COMMENTS).format("".join(f"<p>{write(30)}</p>" for _ in range(pick.randint(1, 5))))

    body = pick.choice(MAIN_PARTS).format(story() + (comments() if pick.random() < 0.15 else ""))
    before, after = ("".join(side() for _ in range(pick.randint(0, 4))) for _ in range(2))
    blocks = page_blocks(f"<html><body>{before}{body}{comments() if pick.random() < 0.3 else ''}{after}</body></html>")
    return blocks, [block.text in main for block in blocks]


def labelled_pages(count: int = 150, seed: int = 5) -> list[tuple[list[Block], list[bool]]]:
    pick = random.Random(seed)
    return [labelled_page(pick) for _ in range(count)]
