"""Reference HTML extraction using the standard library parser, to verify the Spark expressions."""

import re
from html.parser import HTMLParser
from typing import NamedTuple


class Token(NamedTuple):
    kind: str
    value: str
    attributes: dict


class Page(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.tokens: list[Token] = []
        self.feed(html)
        self.close()

    def parse_comment(self, i, report=True):
        """Find the end of a comment per the HTML standard; Python's behavior varies by version."""
        comment = re.compile("<!---?>|<!--.*?--!?>", re.DOTALL).match(self.rawdata, i)
        return comment.end() if comment else len(self.rawdata)

    def handle_starttag(self, tag, attrs):
        self.tokens.append(
            Token("start", tag, {name: value or "" for name, value in attrs[::-1]})
        )

    def handle_endtag(self, tag):
        self.tokens.append(Token("end", tag, {}))

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.tokens.append(Token("text", data, {}))

    def find(self, tag: str, *classes: str) -> list[int]:
        return [
            index
            for index, token in enumerate(self.tokens)
            if token[:2] == ("start", tag)
            and (
                not classes
                or set(classes) & set(token.attributes.get("class", "").split())
            )
        ]

    def inside(self, start: int, siblings: list[int] = ()) -> list[Token]:
        """Return the tokens after ``start`` up to its end tag, the next sibling or end of input."""
        depth, inner_tokens = 1, []
        for index, token in enumerate(self.tokens[start + 1 :], start + 1):
            if token.kind != "text" and token.value == self.tokens[start].value:
                depth += 1 if token.kind == "start" else -1
            if not depth or index in siblings:
                break
            inner_tokens.append(token)
        return inner_tokens

    def text(self, start: int, siblings: list[int] = ()) -> str:
        return "".join(
            token.value
            for token in self.inside(start, siblings)
            if token.kind == "text"
        )

    def heading_links(self) -> list[str | None]:
        headings = self.find("h3", "title")
        links = [
            [t for t in self.inside(h, headings) if t[:2] == ("start", "a")]
            for h in headings
        ]
        return [
            anchors[0].attributes.get("href") if anchors else None for anchors in links
        ]

    def cards(self) -> list[tuple[str | None, str | None]]:
        headings = self.find("h2", "post-card-title")
        return [
            (
                self.tokens[card_index].attributes.get("href"),
                next(
                    (self.text(h, headings) for h in headings if h > card_index), None
                ),
            )
            for card_index in self.find("a", "post-card-image-link")
        ]

    def raw_title(self) -> str | None:
        return next((self.text(index) for index in self.find("title")), None)

    def title(self) -> str:
        return self.raw_title().strip() if self.raw_title() else "No Title"

    def paragraphs(self, tag: str, *classes: str) -> list[str] | None:
        body_indices = self.find(tag, *classes)
        if not body_indices:
            return None
        paragraph_texts, in_paragraph = [], False
        for token in self.inside(body_indices[0]):
            if token.kind != "text" and token.value == "p":
                in_paragraph = token.kind == "start"
                paragraph_texts += [""] * in_paragraph
            elif token.kind == "text" and in_paragraph:
                paragraph_texts[-1] += token.value
        return paragraph_texts
