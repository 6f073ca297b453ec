"""URL helpers: host and country code of a shop page."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Lower-cased host: the third '/'-separated piece, cut before ':', '?' or '#'.

    A URL with fewer than three pieces (no scheme and slashes) gives null.
    Splitting, unlike a strict URL parser, also accepts URLs with spaces.
    """
    piece = F.get(F.split(url, "/"), 2)
    return F.lower(F.regexp_extract(piece, r"^[^:?#]*", 0))


def url_country_code(url: Column) -> Column:
    """Country code of a page: the last '.'-separated label of its host.

    ``https://www.shop.example.co.uk/x`` gives ``uk``; a port, query or upper
    case host does not change the result.
    """
    return F.substring_index(url_host(url), ".", -1)


def referrer_host(url: Column, missing: str = "Undefine") -> Column:
    """Host of a referring URL for reporting, with labels for the odd cases.

    The fill-in text for a missing URL gives ``(none)``, the empty string
    ``(empty)`` and a URL without a host ``(invalid)``.
    """
    host = url_host(url)
    return (
        F.when(url.isNull() | (url == F.lit(missing)), F.lit("(none)"))
        .when(url == F.lit(""), F.lit("(empty)"))
        .when(host.isNull() | (host == F.lit("")), F.lit("(invalid)"))
        .otherwise(host)
    )
