"""Playlist analytics on Spark: counting, comparing and generating playlists.

Subpackages:

* ``sources``   - declared-schema readers for tables, documents and artist files;
* ``functions`` - Column expressions (reject reasons, report lines, links, URIs);
* ``operators`` - DataFrame-to-DataFrame building blocks;
* ``plans``     - end-to-end jobs over a folder of tables;
* ``sinks``     - writers for artist files, reports and stored tables;
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""
