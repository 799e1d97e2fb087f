"""HTML selectors for links and article text on search and feed sites."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwire.functions import markup
from reelwire.functions.markup import Selector

SEARCH, FEED = "search", "feed"


@dataclass(frozen=True)
class SearchLayout:
    """A site with one search page per ticker, whose result headings contain the links."""

    kind: ClassVar[str] = SEARCH
    heading: Selector = Selector("h3", ("title",))
    body: Selector = Selector("div", ("article-body",))

    @property
    def link_selectors(self) -> tuple[Selector, ...]:
        """Outline selectors required by ``links``. Each match of the first yields one link."""
        return self.heading, markup.LINK

    def links(self, page: Column) -> Column:
        """Return one ``href`` struct per heading in page order; null or empty if there are none."""
        hrefs = markup.heading_links(page, self.heading)
        return F.transform(hrefs, lambda href: F.struct(href.alias("href")))


@dataclass(frozen=True)
class FeedLayout:
    """A site with one page of cards for all tickers; each card's heading follows its link."""

    kind: ClassVar[str] = FEED
    card: Selector = Selector("a", ("post-card-image-link",))
    heading: Selector = Selector("h2", ("post-card-title",))
    body: Selector = Selector("div", ("post-content",))

    @property
    def link_selectors(self) -> tuple[Selector, ...]:
        """Outline selectors required by ``links``. Each match of the first yields one link."""
        return self.card, self.heading

    def links(self, page: Column) -> Column:
        """Return one struct of ``href`` and ``heading`` per card, in page order."""
        links = markup.cards(page, self.card, self.heading)
        return F.when(markup.may_contain(page, self.card), links)

    def elements(self, html: Column) -> Column:
        """Return cards and headings without pairing them, so unmatched ones can be detected."""
        page = markup.outline(html, self.card, self.heading)
        may_match = markup.may_contain(html, self.card) | markup.may_contain(
            html, self.heading
        )
        return F.when(
            may_match, markup.extract_cards_and_headings(page, self.card, self.heading)
        )


Layout = SearchLayout | FeedLayout

SEARCH_LAYOUT = SearchLayout()
FEED_LAYOUT = FeedLayout()
LAYOUTS = (SEARCH_LAYOUT, FEED_LAYOUT)
ANY_ARTICLE_BODY = Selector(
    "div", SEARCH_LAYOUT.body.classes + FEED_LAYOUT.body.classes
)
