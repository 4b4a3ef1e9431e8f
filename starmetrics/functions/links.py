"""Parsing of the listing's paging headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The listing caps pagination at 400 pages of 100 items.
MAX_PAGES = 400
PAGE_SIZE = 100

# The last-page link: a page query parameter that ends the URL of the rel="last" link.
LAST_PAGE_PATTERN = r'[?&]page=(\d+)>; rel="last"'


def last_page(link_header: Column | str) -> Column:
    """Page number of the ``rel="last"`` link, or 1 when there is none.

    A header without that link, or whose page parameter is not last in the
    URL, means a single-page listing.
    """
    h = F.col(link_header) if isinstance(link_header, str) else link_header
    n = F.regexp_extract(h, LAST_PAGE_PATTERN, 1)
    return F.coalesce(F.when(n != "", n.try_cast("int")), F.lit(1))


def planned_pages(last: Column, cap: int = MAX_PAGES) -> Column:
    """Pages to fetch: the last page, capped at the listing's page cap."""
    return F.least(last, F.lit(cap))
