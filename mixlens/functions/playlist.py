"""Column expressions over playlist items, requests and report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons an item cannot be counted, tested in this order.
NULL_TRACK, NOT_A_TRACK, NO_ARTIST = "null_track", "not_a_track", "no_artist"

# The scheme under which track URIs are built, and the report's header line.
URI_SCHEME = "music"
REPORT_HEADER = "Artista \t A  B  C"


def primary_artist(artists: Column) -> Column:
    """The first credited artist, or NULL for a NULL or empty list."""
    return F.get(artists, 0)


def reject_reason(track: Column) -> Column:
    """Why an item is unusable, or NULL when it can be counted.

    ``null_track`` for a NULL track, ``not_a_track`` when its type is not exactly
    ``'track'`` (NULL included), ``no_artist`` when its artist list is NULL or
    empty or the first artist has no name.
    """
    first_name = primary_artist(track.getField("artists")).getField("name")
    return (
        F.when(track.isNull(), F.lit(NULL_TRACK))
        .when(~F.coalesce(track.getField("type") == F.lit("track"), F.lit(False)), F.lit(NOT_A_TRACK))
        .when(first_name.isNull(), F.lit(NO_ARTIST))
    )


def playlist_body(name: Column, description: Column, is_public: Column) -> Column:
    """The compact JSON body that creates a playlist: name, description, public.

    NULL values are written as JSON ``null``; quotes, backslashes and line
    breaks are escaped.
    """
    return F.to_json(
        F.struct(name.alias("name"), description.alias("description"), is_public.alias("public")),
        {"ignoreNullFields": "false"},
    )


def track_uri(track_id: Column, scheme: str = URI_SCHEME) -> Column:
    """Percent-encoded ``<scheme>:track:<id>``, as a playlist add request carries it."""
    return F.url_encode(F.concat(F.lit(f"{scheme}:track:"), track_id))


def nested_counts(counts: Column) -> Column:
    """Counts folded left as nested pairs: ``c0``, ``(c0,c1)``, ``((c0,c1),c2)``..."""
    tail = F.slice(counts, 2, F.greatest(F.size(counts) - 1, F.lit(0)))
    return F.aggregate(
        tail,
        F.get(counts, 0).cast("string"),
        lambda acc, c: F.concat(F.lit("("), acc, F.lit(","), c.cast("string"), F.lit(")")),
    )


def report_line(artist: Column, counts: Column) -> Column:
    """One line of the overlap report: the artist, two tabs, the nested counts."""
    return F.concat(artist, F.lit("\t\t"), nested_counts(counts))
