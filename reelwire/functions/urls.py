"""URL construction and parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_search_url(template: Column, term: Column) -> Column:
    """Substitute the search term for each ``{}`` in the template, encoding its spaces as ``+``."""
    return F.replace(template, F.lit("{}"), F.replace(term, F.lit(" "), F.lit("+")))


def host(url: Column) -> Column:
    """Return the lowercase host, including any port; empty if the URL has no ``://``."""
    return F.lower(F.regexp_extract(url, "://([^/?#]*)", 1))


def decode_url_path(path: Column) -> Column:
    """Percent-decode a URL path, preserving literal ``+`` characters."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
