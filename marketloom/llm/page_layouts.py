"""Synthetic training pages for the block labeller: random layouts filled with crawl words, with known main text.

A crawl is unlabelled, and its pages may all use a few templates. These layouts identify their sections by
semantic tags, by class names, or not at all, so that the labeller also learns to use context.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from html import escape

from marketloom.llm.html_blocks import SECTION_KEYWORDS, Block, extract_leaf_blocks

# Unicode private-use character that marks the main text until the page has been parsed.
_MAIN_TEXT_MARKER = "\ue000"
SEMANTIC_TAGS = {
    "header": "header",
    "menu": "nav",
    "footer": "footer",
    "sidebar": "aside",
    "comments": "section",
}
# Boilerplate phrases for the sections around an article.
PHRASES = {
    "notice": [
        "We use cookies to improve your experience.",
        "By continuing you accept our privacy policy.",
    ],
    "advert": ["Advertisement", "Sponsored content", "Buy now and save!"],
    "form": ["Subscribe to our newsletter", "Your email address", "Search this site"],
    "comments": ["Comments", "Leave a reply", "Join the discussion"],
    "links": ["Related articles", "Share this", "Read more", "Most popular"],
    "footer": [
        "All rights reserved.",
        "Copyright ©",
        "Terms of use and privacy policy",
    ],
}


class _Layout:
    """Generator for a single HTML page with a random layout."""

    def __init__(self, rng: random.Random, words: Sequence[str]):
        self._rng, self._words = rng, words
        self._tagged, self._named = rng.choice(
            [(1, 1), (1, 0.5), (1, 0), (0, 1), (0, 1), (0.5, 0.7), (0, 0), (0, 0)]
        )
        self._paragraph = rng.choices(
            ["<p>{}</p>", "<div>{}</div>", "{}<br><br>"], [10, 2, 2]
        )[0]

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability

    def _some(self, build: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(build() for _ in range(self._rng.randint(min_count, max_count)))

    def _any_of(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            build()
            for build in self._rng.sample(builders, len(builders))
            if self._chance(probability)
        )

    def _text(self, max_words: int, section: str = "") -> str:
        if section in PHRASES and self._chance(0.3):
            return self._rng.choice(PHRASES[section])
        start = self._rng.randrange(len(self._words))
        count = self._rng.choice(
            [
                round(max_words ** self._rng.random()),
                self._rng.randint(1, 1 + max_words // 2),
            ]
        )
        return escape(" ".join(self._words[start : start + count])) + "." * (
            max_words > 20 and self._chance(0.85)
        )

    def _link(self, max_words: int = 3) -> str:
        return f"<a href='/'>{self._text(max_words)}</a> "

    def _box(
        self, section: str, inner: str, tag: str | None = None, named: bool = False
    ) -> str:
        tag = tag or (
            SEMANTIC_TAGS.get(section, "div") if self._chance(self._tagged) else "div"
        )
        class_parts = (
            [self._rng.choice(SECTION_KEYWORDS[section].split())]
            if named or self._chance(self._named)
            else []
        )
        if class_parts and section != "content" and self._chance(0.2):
            class_parts.append(self._rng.choice(["post", "top", "bottom"]))
        return f"<{tag} class='{'-'.join(class_parts)}'>{self._wrapped(inner, 0.2)}</{tag}>"

    def _wrapped(self, inner: str, probability: float, tag: str = "div") -> str:
        return f"<{tag}>{inner}</{tag}>" if self._chance(probability) else inner

    def _heading(self, section: str) -> str:
        return self._wrapped(
            self._text(4, section), 1, self._rng.choice(["h2", "h3", "h3", "div"])
        ) * self._chance(0.7)

    def _list(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._wrapped(
                self._some(lambda: self._link(max_words), 2, 7), 0.4, "p"
            )
        return (
            f"<ul>{self._some(lambda: f'<li>{self._link(max_words)}</li>', 2, 6)}</ul>"
        )

    def _menu(self) -> str:
        return self._box("menu", self._list(2))

    def _header(self) -> str:
        name = self._wrapped(
            self._rng.choice([self._link, self._text])(4),
            0.8,
            self._rng.choice(["div", "h1", "p"]),
        )
        tagline = f"<p>{self._text(12)}</p>" * self._chance(0.3)
        return self._box(
            "header", name + tagline + self._any_of(0.4, self._menu, self._form)
        )

    def _notice(self) -> str:
        action = self._rng.choice(
            ["", f"<button>{self._text(2)}</button>", self._link()]
        )
        tag = "dialog" if self._chance(self._tagged / 4) else "div"
        return self._box(
            "notice", self._wrapped(self._text(60, "notice"), 0.5, "p") + action, tag
        )

    def _advert(self, in_article: bool = False) -> str:
        is_link = self._chance(0.4)
        inner = self._wrapped(
            self._link(15) if is_link else self._text(40, "advert"), 0.4, "p"
        )
        tag = self._rng.choice(
            ["div", "div", "div", "aside"] + ["p"] * (not inner.startswith("<p>"))
        )
        section = self._rng.choices(
            ["advert", "notice", "form", "links", "sidebar"], [8, 2, 1, 1, 1]
        )[0]
        if tag == "p":
            return f"<p class='{SECTION_KEYWORDS[section].split()[0]}'>{inner}</p>"
        is_distinct = (
            is_link
            or tag == "aside"
            or (self._paragraph.startswith("<p>") and not inner.startswith("<p>"))
        )
        return self._box(section, inner, tag, named=in_article and not is_distinct)

    def _form(self) -> str:
        prompt = self._wrapped(
            self._text(30, "form"), 0.9, self._rng.choice(["label", "p", "h3"])
        )
        return self._box(
            "form",
            f"{prompt}<input>"
            + f"<button>{self._text(2)}</button>" * self._chance(0.7),
            "form",
        )

    def _hidden(self) -> str:
        return f"<div hidden>{self._wrapped(self._text(60), 0.5, 'p')}</div>"

    def _teaser(self) -> str:
        tag = "article" if self._chance(self._tagged / 2) else "div"
        return f"<{tag}><h3>{self._link(10)}</h3><p>{self._text(40)}</p></{tag}>"

    def _links(self) -> str:
        entries = (
            self._some(self._teaser, 2, 4) if self._chance(0.25) else self._list(10)
        )
        return self._box("links", self._heading("links") + entries)

    def _sidebar(self) -> str:
        about = self._some(lambda: f"<p>{self._text(80)}</p>", 0, 2)
        return self._box(
            "sidebar",
            self._heading("links")
            + about
            + self._any_of(0.5, self._links, self._advert),
        )

    def _comments(self) -> str:
        tag = self._rng.choice(
            ["div", "div", "li", "article" if self._tagged else "div"]
        )
        author = self._rng.choice(
            ["", "<div>{}</div>", "<b>{}</b>", "<h4>{}</h4>", "<p><a>{}</a></p>"]
        )
        body = self._rng.choice(
            [
                "<p>{}</p>",
                "<p>{}</p>",
                "<div>{}</div>",
                "<div class='text'><p>{}</p></div>",
            ]
        )
        reply = "<a>Reply</a>" * self._chance(0.3)
        use_comment_class = self._chance(0.7)

        def build_comment() -> str:
            inner = (
                author.format(self._text(4))
                + self._some(lambda: body.format(self._text(120)), 1, 2)
                + reply
            )
            return (
                self._box("comments", inner, tag)
                if use_comment_class
                else self._wrapped(inner, 1, tag)
            )

        thread = self._wrapped(
            self._some(build_comment, 1, 6), tag == "li", self._rng.choice(["ol", "ul"])
        )
        return self._box(
            "comments",
            self._heading("comments") + thread + self._any_of(0.3, self._form),
        )

    def _footer(self) -> str:
        lines = self._some(
            lambda: self._wrapped(self._text(40, "footer"), 0.5, "p"), 1, 2
        )
        lines += f"<address>{self._text(12)}</address>" * self._chance(0.1)
        return self._box("footer", self._any_of(0.4, lambda: self._list(3)) + lines)

    def _main(self, max_words: int) -> str:
        text = self._text(
            max_words, self._rng.choice(list(PHRASES)) if self._chance(0.1) else ""
        )
        if self._chance(0.02):
            return _MAIN_TEXT_MARKER + self._link()
        return _MAIN_TEXT_MARKER + (
            f"{text} {self._link(6)}{self._text(max_words)}"
            if self._chance(0.15)
            else text
        )

    def _passage(self) -> str:
        def build_items(parent_tag: str, *child_tags: str) -> str:
            entries = self._some(
                lambda: "".join(
                    f"<{tag}>{self._main(20)}</{tag}>" for tag in child_tags
                ),
                1,
                4,
            )
            return f"<{parent_tag}>{entries}</{parent_tag}>"

        def build_table() -> str:
            caption = f"<caption>{self._main(10)}</caption>" * self._chance(0.4)
            return f"<table>{caption}{build_items('tr', 'th')}{self._some(lambda: build_items('tr', 'td'), 1, 3)}</table>"

        builder_weights = {
            lambda: self._paragraph.format(self._main(200)): 40,
            lambda: self._wrapped(self._main(10), 1, self._rng.choice(["h2", "h3"])): 6,
            lambda: build_items(self._rng.choice(["ul", "ol"]), "li"): 3,
            lambda: f"<blockquote>{self._wrapped(self._main(60), 0.5, 'p')}</blockquote>": 2,
            build_table: 1,
            lambda: self._rng.choice(
                [build_items("dl", "dt", "dd"), f"<pre>{self._main(60)}</pre>"]
            ): 2,
            lambda: f"<figure><img><figcaption>{self._main(20)}</figcaption></figure>": 1,
            lambda: self._advert(in_article=True): 4,
            lambda: self._rng.choice([self._links, self._form, self._hidden])(): 2,
        }
        return self._rng.choices(list(builder_weights), list(builder_weights.values()))[
            0
        ]()

    def _article(self, boxed: bool = True) -> str:
        tag = (
            self._rng.choice(["article", "article", "article", "main"])
            if self._chance(self._tagged)
            else "div"
        )
        headline = self._wrapped(
            self._main(16), 1, self._rng.choices(["h1", "h2"], [5, 1])[0]
        ) * self._chance(0.9)
        if tag == "article" and self._chance(0.25):
            headline = self._box("header", headline)
        section_tag = self._rng.choices(["", "section", "div"], [8, 1, 1])[0]
        max_passages = self._rng.choice([0, 2, 4, 8])

        def build_section() -> str:
            intro = self._paragraph.format(self._main(200)) + self._any_of(
                0.1, lambda: self._advert(True)
            )
            return self._wrapped(
                intro + self._some(self._passage, 0, max_passages),
                bool(section_tag),
                section_tag,
            )

        body = self._some(build_section, 1, self._rng.choice([1, 3]))
        body = self._box("content", body) if self._chance(0.3) else body
        boilerplate = self._any_of(
            0.15, self._links, *[self._comments, self._footer] * (self._named == 1)
        )
        return (
            self._box("content", headline + body + boilerplate, tag)
            if boxed
            else headline + body
        )

    def page(self) -> str:
        if self._chance(0.15):
            top = self._any_of(0.3, self._header, self._menu, self._advert)
            bottom = self._any_of(0.3, self._footer)
            return self._wrapped(
                top + self._article(boxed=self._chance(0.4)) + bottom, 0.7, "body"
            )
        above_article = self._any_of(0.15, self._menu, self._advert)
        comments = self._any_of(0.6, self._comments)
        inline_comments = self._chance(0.7)
        main_column = above_article + self._article() + comments * inline_comments
        main_column += self._any_of(0.2, self._links, self._advert, self._form)
        if self._chance(0.5):
            main_column = self._box(
                "content", main_column, "main" if self._chance(self._tagged) else "div"
            )
        columns = [
            self._any_of(0.25, self._sidebar),
            main_column,
            self._any_of(0.45, self._sidebar),
        ]
        if self._chance(0.08):
            middle = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        else:
            middle = (
                self._box("content", "".join(columns))
                if self._chance(0.3)
                else "".join(columns)
            )
        top = self._any_of(0.7, self._header, self._menu) + self._any_of(
            0.25, self._notice, self._advert
        )
        bottom = (
            comments * (not inline_comments)
            + self._any_of(0.15, self._form)
            + self._any_of(0.85, self._footer)
        )
        body = (
            self._any_of(0.2, self._notice)
            + top
            + middle
            + bottom
            + self._any_of(0.15, self._notice, self._hidden)
        )
        # Some web frameworks wrap the whole page in a form.
        return f"<html><body>{self._wrapped(self._wrapped(body, 0.4), 0.04, 'form')}</body></html>"


def generate_labelled_page(
    rng: random.Random, words: Sequence[str]
) -> tuple[list[Block], list[bool]]:
    """Generate a random page from slices of ``words`` and return its blocks and their main-text labels."""
    blocks = extract_leaf_blocks(_Layout(rng, words).page())
    labels = [_MAIN_TEXT_MARKER in block.text for block in blocks]
    for block in blocks:
        block.text = block.text.replace(_MAIN_TEXT_MARKER, "")
    return blocks, labels
