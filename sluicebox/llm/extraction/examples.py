"""Synthetic labelled pages for training the default model, built from random layout components.

A page marks its sections with semantic tags, descriptive class names, or neither. Articles range
from one word to long prose, so the model learns the location of the main text, not its quality.
"""

from collections.abc import Callable, Iterator
from random import Random

from sluicebox.llm.extraction.features import ARTICLE, ROLE_TAGS, ROLE_WORDS
from sluicebox.llm.prose import generate_word, generate_words

STYLES = ("semantic", "semantic", "named", "named", "anonymous")


def generate_labelled_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield ``count`` synthetic ``(html, main_text)`` pairs."""
    rng = Random(seed)
    for _ in range(count):
        yield _PageGenerator(rng).page()


class _PageGenerator:
    def __init__(self, rng: Random) -> None:
        self._random = rng
        self._style = rng.choice(STYLES)
        self._main_text: list[str] = []

    def page(self) -> tuple[str, str]:
        if self._chance(0.05):
            texts = [self._random_text() for _ in range(self._random.randint(1, 3))]
            fragment = "".join(
                self._kept(self._random.choice(["p", None]), text) for text in texts
            )
            return fragment, "\n".join(texts)
        top = self._some(
            0.5, self._notice, self._header, self._menu, self._advert, self._form
        )
        content, page_style = self._article(), self._style
        # Even a page that marks its sections may leave those below the article unmarked.
        self._style = "anonymous" if self._chance(0.4) else page_style
        content += self._some(
            0.3, self._advert, self._teasers, self._cards, self._comments
        )
        self._style = page_style
        if self._chance(0.4):
            content = self._part(ARTICLE, self._some(0.3, self._menu) + content)
        columns = [content, self._some(0.5, self._sidebar)][
            :: self._random.choice([1, -1])
        ]
        if self._chance(0.1):
            columns.append(self._some(0.5, lambda: self._sentences(2)))
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</table>",
            ]
        bottom = self._some(0.3, self._form) + self._some(0.9, self._footer)
        body = top + "".join(columns) + bottom + self._some(0.2, self._notice)
        return f"<html><body>{body}</body></html>", "\n".join(self._main_text)

    def _article(self) -> str:
        headline = self._some(0.85, lambda: self._kept("h1", self._random_text()))
        if headline and self._style == "semantic" and self._chance(0.3):
            headline = f"<header>{headline}</header>"
        paragraph_tag = self._random.choice(["p", "p", "p", "p", "div", None])
        n_parts = self._random.choice([1, 2, 4, 6, 10])
        body = "".join(self._article_part(paragraph_tag) for _ in range(n_parts))
        if self._chance(0.2):
            body = (
                self._part(ARTICLE, body)
                if self._style == "named"
                else f"<div>{body}</div>"
            )
        elif self._chance(0.2):
            teasers = self._some(0.5, self._teasers)
            rest = "".join(
                self._article_part(paragraph_tag) for _ in range(1 + n_parts // 2)
            )
            body = f"<div>{body}</div>{teasers}<div>{rest}</div>"
        elif self._style == "anonymous" and self._chance(0.15):
            return f"{headline}{body}<p>&copy; {self._sentences(1)}</p>"
        extras = (
            []
            if self._style == "anonymous"
            else [self._menu, self._footer, self._comments]
        )
        return self._part(ARTICLE, headline + body + self._some(0.15, *extras))

    def _article_part(self, paragraph_tag: str | None) -> str:
        def build_list(outer_tag: str, item_tag: str) -> str:
            texts = (self._words(1, 12) for _ in range(self._random.randint(2, 4)))
            return f"<{outer_tag}>{''.join(self._kept(item_tag, text) for text in texts)}</{outer_tag}>"

        content_builders = [
            lambda: self._kept(f"h{self._random.randint(2, 6)}", self._words(1, 7)),
            lambda: self._kept(
                self._random.choice(["blockquote", "pre"]), self._random_text()
            ),
            lambda: build_list(self._random.choice(["ul", "ol"]), "li"),
            lambda: build_list(
                *self._random.choice([("table", "td"), ("figure", "figcaption")])
            ),
            lambda: build_list("dl", self._random.choice(["dt", "dd"])),
            lambda: self._kept("p", self._random_text(), '<a href="/">{}</a>'),
        ]
        boilerplate = [
            self._advert,
            self._teasers,
            self._form,
            self._notice,
            self._sidebar,
        ]
        boilerplate = boilerplate[1:3] if self._style == "anonymous" else boilerplate
        paragraph = self._kept(paragraph_tag, self._random_text())
        return (
            paragraph
            + self._some(0.06, *content_builders)
            + self._some(0.05, *boilerplate)
        )

    def _kept(self, tag: str | None, text: str, template: str = "{}") -> str:
        self._main_text.append(text)
        return f"<{tag}>{template.format(text)}</{tag}>" if tag else f"{text}<br><br>"

    def _header(self) -> str:
        tag = self._random.choice(["h1", "div", "div", "p"])
        name = self._link(1, 3) if self._chance(0.6) else self._words(1, 3)
        slogan = self._some(0.5, lambda: self._filler(1))
        return self._part(
            "header", f"<{tag}>{name}</{tag}>{slogan}{self._some(0.4, self._menu)}"
        )

    def _menu(self) -> str:
        links = [self._link(1, 2) for _ in range(self._random.randint(2, 6))]
        if self._chance(0.3):
            return self._part("menu", " | ".join(links))
        links += [self._words(1, 2)] * self._chance(0.2)
        return self._part("menu", f"<ul><li>{'<li>'.join(links)}</ul>")

    def _teasers(self) -> str:
        links = "".join(
            f"<li>{self._link(3, 12)}" for _ in range(self._random.randint(2, 4))
        )
        heading = self._some(0.5, lambda: f"<h3>{self._words(1, 3)}</h3>")
        return self._part("sidebar", f"{heading}<ul>{links}</ul>")

    def _cards(self) -> str:
        def build_card() -> str:
            tag = self._random.choice(["article", "div"])
            return (
                f"<{tag}><h3>{self._link(3, 8)}</h3><p>{self._sentences(2)}</p></{tag}>"
            )

        return self._part(
            "sidebar", build_card() + self._some(0.6, build_card, build_card)
        )

    def _sidebar(self) -> str:
        return self._part(
            "sidebar", self._filler(3) + self._some(0.5, self._teasers, self._advert)
        )

    def _advert(self) -> str:
        if self._style != "anonymous" and self._chance(0.15):
            return f'<div><span class="ad">{self._sentences(1)}</span></div>'
        label = self._some(0.2, lambda: "<p>Advertisement</p>")
        content = self._filler(2) if self._chance(0.7) else self._link(3, 9)
        return self._part("advert", label + content)

    def _notice(self) -> str:
        text = self._random.choice(["We use cookies. ", ""]) + self._sentences(2)
        text = self._random.choice(
            ["{}", "<p>{}</p>", "<p>{}</p><button>OK</button>"]
        ).format(text)
        return self._part("notice", text)

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 3)}</label><input><button>Subscribe</button>"
        return f"<form>{self._some(0.5, lambda: self._filler(2))}{fields}</form>"

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._link(1, 2) if self._chance(0.4) else self._words(1, 2)
            author += self._random.choice([" says:", " wrote:", ""])
            text = (
                self._some(0.7, lambda: f"<div>{author}</div>")
                + f"<p>{self._sentences(4)}</p>"
            )
            return self._part(self._random.choice(["comments", ARTICLE]), text)

        heading = self._some(0.5, lambda: "<h3>Comments</h3>")
        return self._part(
            "comments",
            heading + build_comment() + self._some(0.5, build_comment, build_comment),
        )

    def _footer(self) -> str:
        template = self._random.choice(
            ["&copy; {}", "<p>{} All rights reserved.</p>", "<p>{}</p>"]
        )
        return self._part(
            "footer", self._some(0.3, self._menu) + template.format(self._sentences(2))
        )

    def _part(self, role: str, content: str) -> str:
        tags = [tag for tag, tag_role in ROLE_TAGS.items() if tag_role == role]
        if self._style == "semantic" and tags and self._chance(0.85):
            tag = self._random.choice(tags)
            return f"<{tag}>{content}</{tag}>"
        css_class = self._random.choice(ROLE_WORDS[role].split())
        if self._style == "anonymous":
            css_class = self._some(0.7, lambda: generate_word(self._random))
        return (
            f'<div class="{css_class}">{content}</div>'
            if css_class
            else f"<div>{content}</div>"
        )

    def _filler(self, max_sentences: int) -> str:
        template = self._random.choice(["<div>{}</div>", "<p>{}</p>"])
        return template.format(self._sentences(max_sentences))

    def _random_text(self) -> str:
        if self._chance(0.3):
            return self._words(1, self._random.choice([2, 10, 60]))
        if self._chance(0.04):
            return self._random.choice(
                ["We bake cookies.", "All rights reserved.", "She wrote:"]
            )
        return self._sentences(self._random.choice([1, 3, 8]))

    def _sentences(self, max_sentences: int) -> str:
        return " ".join(
            self._words(1, 16) + "."
            for _ in range(self._random.randint(1, max_sentences))
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        return generate_words(self._random, min_words, max_words).capitalize()

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(build() for build in builders if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
