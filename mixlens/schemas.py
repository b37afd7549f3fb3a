"""Declared schemas of every table the library reads.

Inputs are always read with these schemas, never inferred, so that a file whose
columns do not match fails the read instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(*spec: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


S, L, T, B = StringType(), LongType(), TimestampType(), BooleanType()

ARTIST = _fields(("name", S), ("id", S))
TRACK = _fields(("id", S), ("name", S), ("type", S), ("artists", ArrayType(ARTIST)))
ITEM = _fields(("track", TRACK))
PAGE = _fields(("offset", L), ("items", ArrayType(ITEM)))

PLAYLIST_DOCS = _fields(
    ("id", S), ("snapshot_id", S), ("name", S), ("fetched_at", T), ("tracks", PAGE)
)
# The part of a document that tells which artists a playlist holds.
PLAYLIST_ARTISTS = _fields(
    ("id", S),
    ("snapshot_id", S),
    ("fetched_at", T),
    ("tracks", _fields(("offset", L), ("items", ArrayType(_fields(("track", _fields(("type", S), ("artists", ArrayType(_fields(("name", S))))))))))),
)
ARTIST_LINES = _fields(("path", S), ("line_no", L), ("line", S))
SOURCE_LABELS = _fields(("source_name", S), ("playlist_id", S))
TRACK_CATALOG = _fields(
    ("artist_id", S), ("market", S), ("track_id", S), ("score", L),
    ("track_name", S), ("fetched_at", T),
)
COMPARE_GROUPS = _fields(("group_id", S), ("slot", L), ("playlist_id", S))
PLAYLIST_REQUESTS = _fields(
    ("request_id", L), ("playlist_id", S), ("owner_id", S), ("name", S),
    ("description", S), ("is_public", B), ("requested_at", T),
)
STORED_PLAYLISTS = _fields(
    ("playlist_id", S), ("owner_id", S), ("name", S), ("description", S),
    ("is_public", B), ("created_at", T),
)
STORED_TRACKS = _fields(("playlist_id", S), ("pos", L), ("track_id", S), ("added_at", T))
MIX_ARTISTS = _fields(("playlist_id", S), ("slot", L), ("artist_id", S))
TRACK_APPENDS = _fields(
    ("append_id", L), ("batch_id", S), ("playlist_id", S), ("batch_pos", L),
    ("track_id", S), ("requested_at", T),
)
SHARE_LINKS = _fields(("url", S), ("shared_at", T))

TABLES: dict[str, StructType] = {
    "playlist_docs": PLAYLIST_DOCS,
    "artist_lines": ARTIST_LINES,
    "source_labels": SOURCE_LABELS,
    "track_catalog": TRACK_CATALOG,
    "compare_groups": COMPARE_GROUPS,
    "playlist_requests": PLAYLIST_REQUESTS,
    "stored_playlists": STORED_PLAYLISTS,
    "stored_tracks": STORED_TRACKS,
    "mix_artists": MIX_ARTISTS,
    "track_appends": TRACK_APPENDS,
    "share_links": SHARE_LINKS,
}
