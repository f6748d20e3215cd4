"""Where jobs keep their intermediate and output tables.

Jobs never pick a machine-local folder: intermediate tables, streaming
checkpoints and the default warehouse all live under the shared folder that
the cluster names in `spark.checkpoint.dir`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint()` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def default_warehouse(spark: SparkSession) -> str:
    """Default root of the raw, mart and gold namespaces."""
    return f"{shared_dir(spark)}/warehouse"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under `path`; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return [status.getPath().getName() for status in p.getFileSystem(conf).listStatus(p)]


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, which readers see only once it is complete."""
    files, target = _file_system(spark, path)
    _, part = _file_system(spark, f"{path}.part")
    stream = files.create(part, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not files.rename(part, target):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """The contents of a small text file."""
    files, p = _file_system(spark, path)
    stream = files.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a file or folder. Callers pass only paths that they made in the same run."""
    files, p = _file_system(spark, path)
    files.delete(p, True)
