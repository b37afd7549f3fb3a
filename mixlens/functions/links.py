"""Share links: which playlist or artist id a pasted link names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A qualifying link, matched against the raw text: scheme http or https in any
# case, a host, a path of exactly /playlist/<id> or /artist/<id> with an id of
# ASCII letters and digits, then optionally a query or fragment. Blanks are not
# allowed anywhere, so surrounding prose or white space never qualifies.
SHARE_LINK = r"^(?i:https?)://[^/?#\s]+/(playlist|artist)/([A-Za-z0-9]+)([?#]\S*)?\z"


def link_kind(url: Column) -> Column:
    """``'playlist'`` or ``'artist'`` for a qualifying link, else NULL."""
    return F.when(url.rlike(SHARE_LINK), F.regexp_extract(url, SHARE_LINK, 1))


def link_id(url: Column) -> Column:
    """The id a qualifying link names, else NULL."""
    return F.when(url.rlike(SHARE_LINK), F.regexp_extract(url, SHARE_LINK, 2))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
