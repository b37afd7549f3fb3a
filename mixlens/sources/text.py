"""Artist files: plain UTF-8 text, one artist name per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.operators.ordering import number_within


def read_artist_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the artist text files anywhere under ``folder`` as ``(path, line_no, line)`` rows.

    ``path`` is relative to ``folder``, as playlists' labels name their files.
    Only a line feed ends a line. Every line is a record, repeats and blank lines
    included; ``line_no`` counts from 1 within each file. Files stay splittable: a
    line's place in its file is the start of its split plus its order inside the
    split, and ``number_within`` turns that into line numbers without sending a
    large file through one task.
    """
    top = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = top.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    above = len(store.makeQualified(top).toUri().getPath().rstrip("/")) + 1
    # Spark gives paths as percent-encoded URIs, in which a plus sign stands for itself.
    uri = F.regexp_replace(F.col("_metadata.file_path"), r"^[^:/]+:(//[^/]*)?", "")
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.substring(path, above + 1, 1 << 30).alias("path"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__seq"),
        F.col("value").alias("line"),
    )
    numbered = number_within(lines, ["path"], ["__block", "__seq"], "line_no")
    return numbered.select("path", "line_no", "line")
