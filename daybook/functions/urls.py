"""Column expressions for parsing clickstream URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def page_of(url: Column) -> Column:
    """Return the URL without its query string or fragment."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def is_order_confirmation(url: Column) -> Column:
    """Check whether the URL is the order confirmation page."""
    return page_of(url) == "/thanks"


def section_of(url: Column) -> Column:
    """Return the first path segment, such as `product`, or an empty string for the home page."""
    return F.split_part(page_of(url), F.lit("/"), F.lit(2))


def campaign_of(url: Column) -> Column:
    """Return the first `src` query parameter without URL-decoding, or null if absent or empty."""
    source = F.regexp_extract(url, r"\A[^?#]*+\?(?:[^#]*?&)??src=([^&#]*+)", 1)
    return F.nullif(F.when(url.contains("src="), source), F.lit(""))
