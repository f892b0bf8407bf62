"""Session helpers: a local session for tools and tests, and the shared folder.

Jobs that materialise tables (feature table, quarantine, snapshots, streaming
checkpoints) write below the folder named by ``spark.checkpoint.dir``.  On a
cluster that setting must name shared storage; only a local-mode session
without it gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "cardwatch", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session with the settings every job here assumes."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_private_roots: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Root folder for materialised tables and checkpoints.

    Uses ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a new private folder is made for the
    application; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    app = spark.sparkContext.applicationId
    root = spark.conf.get(CHECKPOINT_CONF, None) or _private_roots.get(app)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
        root = _private_roots[app] = tempfile.mkdtemp(prefix="cardwatch-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, never reused folder for one run of ``job`` below the shared root."""
    return os.path.join(shared_root(spark), "cardwatch", job, uuid.uuid4().hex)


def materialize(spark: SparkSession, df, name: str):
    """Write ``df`` as Parquet below the shared root and read it back.

    Cuts the lineage of a plan that several later branches reuse (each branch
    would otherwise recompute it), and survives the loss of executors because
    the files live in shared storage.
    """
    path = run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


#: Whole texts that a Python worker gets at a time.
TEXTS_AT_ONCE = 1_000
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_text_batches(spark: SparkSession) -> None:
    """Let the session hand whole texts to Python workers in small batches, of which both sides hold several copies."""
    most = int(spark.conf.get(BATCH_CONF))
    if not 0 < most <= TEXTS_AT_ONCE:
        spark.conf.set(BATCH_CONF, str(TEXTS_AT_ONCE))


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package's source to the session's executors, once per application.

    Functions that run in Python workers can then import it, and keep what they have
    loaded (tokenizers, tables) from one task to the next.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    package = Path(__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="cardwatch-"), "cardwatch-source.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)


def pickle_by_value(module) -> None:
    """Send ``module``'s functions and classes to Python workers by value.

    Python code that runs on executors (pandas functions, stream processors)
    then needs no installed copy of this package on the workers.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
