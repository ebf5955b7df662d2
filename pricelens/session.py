"""Session settings and the shared working folder.

Jobs that persist tables (landing, merges, exports) write below the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared storage on a
cluster, so written tables and reliable checkpoints survive lost executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution with skew handling.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "pricelens", **conf: str) -> SparkSession:
    """Create or get a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    When the session names none, checkpoints are pointed at a folder below the
    session's warehouse directory (where the cluster keeps its tables) and that
    folder is used.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_pricelens_shared")
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point reliable checkpoints at the shared folder if the context has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/pricelens/{job}/{uuid.uuid4().hex}"


def split_bytes_for(total_bytes: int, cores: int, low: int = 1 << 20, high: int = 128 << 20) -> int:
    """File split size giving about two scan tasks per core, between 1 MB and 128 MB."""
    return max(low, min(high, total_bytes // max(1, 2 * cores)))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``pricelens`` importable by Python workers (once per application).

    Jobs with pandas UDFs or ``mapInPandas`` pickle functions by module name, so
    executors must import the package. It is zipped, written to the shared folder
    through the Hadoop file system, and added with ``addPyFile``.
    """
    import io
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package)))
    target = f"{shared_dir(spark)}/pricelens/_code/{uuid.uuid4().hex}/pricelens.zip"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(path, True)
    stream.write(bytearray(buffer.getvalue()))
    stream.close()
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
