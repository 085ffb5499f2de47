"""Generate labelled block sequences for training, since crawled pages are unlabelled.

Pages that mark their article with HTML5 landmarks are labelled from that markup. To cover other
layouts, synthetic pages with known labels are generated from words in the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from random import Random

from millwright.llm.html.markup import HINTS, Block, extract_leaf_blocks, path_of

Example = tuple[list[Block], list[bool]]

# Maps each boilerplate section to its semantic HTML tag and typical phrases.
_BOILERPLATE = {
    "menu": (
        "nav",
        ["Home", "News", "About us", "Contact", "Next page", "Skip to content"],
    ),
    "header": (
        "header",
        ["Sign in", "Your daily source of news", "Welcome to our site"],
    ),
    "footer": ("footer", ["© All rights reserved.", "Privacy policy", "Terms of use"]),
    "sidebar": (
        "aside",
        ["Related articles", "Most read", "You may also like", "Read more"],
    ),
    "sharing": ("menu", ["Share this", "Follow us", "Print", "Email"]),
    "notice": (
        "dialog",
        ["We use cookies to improve your experience.", "Accept all cookies"],
    ),
    "advert": ("aside", ["Advertisement", "Sponsored", "Buy now and save"]),
    "form": ("form", ["Subscribe to our newsletter", "Your email address", "Search"]),
    "comments": (
        "aside",
        ["Comments", "Leave a reply", "Reply", "Posted two days ago"],
    ),
}
_BOILERPLATE_PATH = path_of(
    *(f"<{tag}>" for tag, _ in _BOILERPLATE.values()),
    *(word for section in _BOILERPLATE for word in HINTS[section]),
)
_HEADER_PATH = path_of("<header>", "header")
_HEADLINE_PATH = path_of("<article>", "<h1>")
# Article content other than paragraphs, as (container tag, item tag, max items).
_ARTICLE_INSERTS = [
    *(("", tag, 1) for tag in "h2 h2 h3 h3 h4 h5 h6 pre blockquote".split()),
    ("figure", "figcaption", 1),
    ("blockquote", "p", 2),
    ("section", "p", 4),
    ("ul", "li", 6),
    ("ol", "li", 6),
    ("table", "td", 8),
    ("table", "th", 3),
    ("dl", "dt", 2),
    ("dl", "dd", 2),
]
# Private-use character that marks main text blocks in a synthetic page. Stripped after parsing.
_MAIN_TEXT_MARKER = "\ue000"


def label_by_landmarks(blocks: list[Block]) -> Example | None:
    """Label non-boilerplate blocks inside `<article>` as main text, falling back to `<main>`.

    A headline counts even inside the article's own header. Return None if no block qualifies.
    """
    paths = []
    for block in blocks:
        path, is_headline = (
            block.element.path,
            not _HEADLINE_PATH & ~block.element.inner,
        )
        paths.append(
            0 if path & _BOILERPLATE_PATH & ~(_HEADER_PATH * is_headline) else path
        )
    for landmark in map(path_of, ("<article>", "<main>")):
        if any(labels := [bool(path & landmark) for path in paths]):
            return blocks, labels
    return None


def _render_element(tag: str, content: str, attributes: str = "") -> str:
    return f"<{tag}{attributes}>{content}</{tag}>" if tag else content


def _render_link(text: str) -> str:
    return _render_element("a", text, ' href="/"')


class SyntheticPageGenerator:
    """Generate random pages in three styles: semantic tags, divs with class names, and bare divs.

    When markup identifies the article, some surrounding boilerplate may get only generic markup.
    """

    def __init__(self, words: Sequence[str], seed: int) -> None:
        self._random = Random(seed)
        fallback_text = " ".join(
            phrase for _, phrases in _BOILERPLATE.values() for phrase in phrases
        )
        self._words = [
            escape(word.replace(_MAIN_TEXT_MARKER, ""))
            for word in words or fallback_text.split()
        ]
        self._style, self._anonymous_share = "", 0.0

    def example(self) -> Example:
        blocks = extract_leaf_blocks(self._page())
        labels = [_MAIN_TEXT_MARKER in block.text for block in blocks]
        for block in blocks:
            block.text = block.text.replace(_MAIN_TEXT_MARKER, "")
        return blocks, labels

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _pick(self, *options: str) -> str:
        return self._random.choice(options)

    def _text(self, min_words: int, max_words: int) -> str:
        num_words = round(min_words * (max_words / min_words) ** self._random.random())
        return " ".join(self._random.choices(self._words, k=num_words))

    def _name(self, section: str) -> str:
        words = [self._pick(*HINTS[section])]
        if self._chance(0.4):
            words.append(
                self._pick(*HINTS["frame"], *HINTS["content"] * (section != "frame"))
            )
        return f' class="{"-".join(words)}"' * (self._style != "bare")

    def _frame(self, content: str) -> str:
        while self._chance(0.3):
            class_attr = self._name(self._pick("frame", "frame", "content"))
            content = _render_element("div", content, class_attr * self._chance(0.7))
        return content

    def _page(self) -> str:
        self._style = self._random.choices(["semantic", "named", "bare"], [5, 4, 1.5])[
            0
        ]
        self._anonymous_share = 0.0
        article, is_marked = self._article() if self._chance(0.95) else ("", False)
        generic_markup_rate = 0.6 * self._chance(0.6)
        self._anonymous_share = generic_markup_rate * is_marked
        main_html = self._some(0.15, "menu", "advert", "notice") + article
        trailing_sections = self._random.sample(
            ["sharing", "comments", "sidebar", "form", "advert"], 5
        )
        if self._chance(0.5):
            main_html = main_html + self._some(0.4, *trailing_sections)
            trailing_sections = ["sidebar"]
        if self._style == "semantic" and (
            "<article" not in article or self._chance(0.4)
        ):
            main_html, self._anonymous_share = _render_element(
                "main", main_html
            ), generic_markup_rate * bool(article)
        leading_html = self._some(
            0.55, "notice", "header", "menu", "advert"
        ) + self._some(0.2, "sidebar")
        trailing_html = self._some(0.4, *trailing_sections)
        if self._chance(0.06 if article else 0.3):
            return main_html if article else self._furniture(self._pick(*_BOILERPLATE))
        footer_html = self._some(0.8 if article else 1, "footer") + self._some(
            0.15, "notice"
        )
        if self._style != "semantic" and self._chance(0.15):
            rows = [
                [leading_html],
                [self._some(0.7, "menu"), main_html, trailing_html],
                [footer_html],
            ]
            cells = (
                "".join(_render_element("td", self._unwrapped(cell)) for cell in row)
                for row in rows
            )
            return _render_element(
                "table", "".join(_render_element("tr", row) for row in cells)
            )
        page = self._frame(
            leading_html + self._frame(main_html) + trailing_html + footer_html
        )
        # Some sites wrap the whole page in a form, or in an element with a boilerplate class name.
        class_attr = self._name(
            self._pick("form", "form", *_BOILERPLATE)
        ) * self._chance(0.7)
        return _render_element(
            self._pick("form", "form", "div") * self._chance(0.15), page, class_attr
        )

    def _unwrapped(self, html: str) -> str:
        """Unwrap a lone plain div, since layout tables often use a cell in its place."""
        is_plain_div = html.startswith("<div>") and html.count("<div") == 1
        return html.replace("<div>", "").replace("</div>", "") if is_plain_div else html

    def _article(self) -> tuple[str, bool]:
        """Return the article HTML and whether its tag or class identifies it as an article."""
        tag = "article" if self._style == "semantic" and self._chance(0.8) else "div"
        title = _render_element(
            self._pick("h1", "h1", "h1", "h2"), _MAIN_TEXT_MARKER + self._text(1, 14)
        )
        title = _render_element(
            "header" * (tag == "article" and self._chance(0.25)), title
        )
        template = self._pick(
            *["<p>{}</p>"] * 6, "<p>{}", "<div>{}</div>", "{}<br><br>"
        )
        while self._style != "bare" and self._chance(0.2):
            template = _render_element(
                self._pick("div", "section"), self._frame(template)
            )
        body = ""
        for _ in range(int(30 ** self._random.random())):
            body += self._passage(template)
            if self._style != "bare":
                body += self._some(
                    0.025, "advert", "sidebar", "sharing", "form", "notice"
                )
        if self._style != "bare" and self._chance(0.2):
            body = self._pick(body, "") + self._verse(template)
        if self._chance(0.15):
            title = _render_element(
                "div", title + self._passage(template) * (tag == "article")
            )
        content = title * self._chance(0.85) + self._frame(body)
        if self._style != "bare":
            content += self._some(
                0.12, "sharing", "footer", "sidebar", "comments", "menu"
            )
        if self._style != "semantic" and self._chance(0.3):
            tag = self._pick("section", "td", "")
        class_attr = self._name("content") * self._chance(
            0.75 if self._style == "named" else 0.25
        )
        article = _render_element(
            "table" * (tag == "td"), _render_element(tag, content, class_attr)
        )
        return article, tag == "article" or bool(tag and class_attr)

    def _verse(self, template: str) -> str:
        """Generate many short, often repeated lines that only markup distinguishes from a menu."""
        num_distinct = self._random.choice([1, 20])
        lines = [self._text(1, 6) + self._pick(".", "") for _ in range(num_distinct)]
        sampled_lines = self._random.choices(lines, k=self._random.randint(3, 40))
        return "".join(
            template.format(_MAIN_TEXT_MARKER + line) for line in sampled_lines
        )

    def _passage(self, template: str) -> str:
        """Generate a paragraph from `template`, or occasionally another type of article element."""
        if self._chance(0.78):
            text = self._text(15, 200) if self._chance(0.75) else self._text(1, 15)
            if self._style != "bare" and self._chance(0.12):
                # Within a marked-up article, even unusual or boilerplate-like wording is main text.
                phrase = self._pick(
                    *_BOILERPLATE[self._pick(*_BOILERPLATE)][1], *[self._text(1, 2)] * 4
                )
                text = " ".join([phrase] * int(100 ** self._random.random()))
            link = f" {_render_link(self._text(1, 5))}" * self._chance(0.15)
            return template.format(
                f"{_MAIN_TEXT_MARKER}{text}{link}{'.' * self._chance(0.8)}"
            )
        container_tag, item_tag, max_items = self._random.choice(_ARTICLE_INSERTS)
        max_words = 10 if item_tag[0] in "ht" else 60
        texts = (
            self._text(1, max_words) for _ in range(self._random.randint(1, max_items))
        )
        return _render_element(
            container_tag,
            "".join(
                _render_element(item_tag, _MAIN_TEXT_MARKER + text) for text in texts
            ),
        )

    def _some(self, probability: float, *sections: str) -> str:
        return "".join(
            self._furniture(section)
            for section in sections
            if self._chance(probability)
        )

    def _furniture(self, section: str) -> str:
        use_generic_markup = self._chance(self._anonymous_share)
        content = (
            self._comments(use_generic_markup)
            if section == "comments"
            else self._filling(section)
        )
        if use_generic_markup:
            class_attr = self._name("frame") * self._chance(0.3)
            return _render_element(
                self._pick("div", "div", "section"), content, class_attr
            )
        content = self._frame(content)
        has_semantic_tag = self._style == "semantic" and section not in (
            "advert",
            "comments",
            "sharing",
        )
        if (has_semantic_tag or section == "form") and self._chance(0.75):
            return _render_element(
                _BOILERPLATE[section][0],
                content,
                self._name(section) * self._chance(0.3),
            )
        allow_paragraph = "<" not in content and self._style != "bare"
        tag = self._pick(
            "div", "div", "div", "section", "p" if allow_paragraph else "div"
        )
        return _render_element(tag, content, self._name(section))

    def _phrase(self, section: str, max_words: int) -> str:
        """Generate boilerplate text. Bare pages lack markup cues, so favor short, stock phrases."""
        is_bare = self._style == "bare"
        if self._chance(0.6 if is_bare else 0.25):
            return self._pick(*_BOILERPLATE[section][1])
        return self._text(
            1, min(max_words, 12) if is_bare else max_words
        ) + "." * self._chance(0.4)

    def _caption(self, section: str) -> str:
        tag = "h1" if section == "header" else self._pick("h2", "h3", "h4")
        return _render_element(tag, self._phrase(section, 4)) * self._chance(0.4)

    def _comments(self, use_generic_markup: bool) -> str:
        is_semantic = self._style == "semantic" and not use_generic_markup
        tag = self._pick("div", "li", "article" if is_semantic else "div")
        class_attr = self._name("comments") * (
            not use_generic_markup and self._chance(0.5)
        )
        show_author = self._style == "bare" or self._chance(0.5)
        thread = self._caption("comments")
        for _ in range(self._random.randint(1, 6)):
            author = _render_element(
                "div", f"{_render_link(self._text(1, 2))} {self._phrase('comments', 3)}"
            )
            thread += _render_element(
                tag,
                author * show_author + _render_element("p", f"{self._text(4, 120)}."),
                class_attr,
            )
        return thread

    def _filling(self, section: str) -> str:
        if (
            section in ("menu", "sharing")
            or section in ("sidebar", "footer")
            and self._chance(0.5)
        ):
            template = self._pick("<li>{}</li>", "<li>{}</li>", "{} | ", "<p>{}</p>")
            max_words = 10 if section == "sidebar" else 2
            num_links = self._random.randint(2, 7)
            links = "".join(
                template.format(_render_link(self._phrase(section, max_words)))
                for _ in range(num_links)
            )
            return self._caption(section) + _render_element(
                "ul" * ("<li>" in template), links
            )
        if self._chance(0.5):
            return self._phrase(
                section, 40
            ) + f" {_render_link(self._text(1, 3))}" * self._chance(0.3)
        texts = (self._phrase(section, 90) for _ in range(self._random.randint(1, 3)))
        card_tag = self._pick("", "div", "article" * (self._style == "semantic")) * (
            section == "sidebar"
        )
        return self._caption(section) + "".join(
            _render_element(card_tag, _render_element("p", text)) for text in texts
        )
