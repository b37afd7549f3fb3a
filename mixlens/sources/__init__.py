"""Sources: declared-schema readers for tables, documents and artist files."""

from mixlens.sources.documents import read_playlist_artists, read_playlist_docs
from mixlens.sources.tables import SchemaMismatch, read_parquet, read_table, table_path
from mixlens.sources.text import read_artist_files

__all__ = [
    "SchemaMismatch",
    "read_artist_files",
    "read_parquet",
    "read_playlist_artists",
    "read_playlist_docs",
    "read_table",
    "table_path",
]
