"""Where jobs keep the files they write and the lineage they cut.

Jobs that store tables, and operators that cut lineage with ``checkpoint()``,
use the shared folder the cluster names in ``spark.checkpoint.dir``. The library
reads that setting and never picks a machine-local folder itself.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a cluster it must be configured; the library never invents one there.
    A ``local[...]`` session with no setting (a laptop or a test run) gets a
    fresh temporary folder, since all of its tasks share one machine.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None)
        if not found and sc.master.startswith("local"):
            found = tempfile.mkdtemp(prefix="mixlens-")
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return found.rstrip("/")


_shared_with: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Send this package to every executor, once per application.

    Python functions that run in tasks can then import it, installed there or
    not. Spark itself serves the archive, so only the driver reads the file.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shared_with:
        return
    package = Path(__file__).resolve().parent
    archive = f"{tempfile.mkdtemp(prefix='mixlens-package-')}/{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    sc.addPyFile(archive)
    _shared_with.add(sc.applicationId)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/mixlens-runs/{job}-{uuid.uuid4().hex}"
