"""Small Hadoop FileSystem helpers, so paths work on any Hadoop-compatible store.

Listing goes through Hadoop, never ``os`` or ``glob``, because archive and landing
locations are usually object-store or HDFS URIs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one visible (non ``_``/``.``) file."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created itself earlier in the same run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def has_child_dir(spark: SparkSession, path: str, prefix: str) -> bool:
    """True when ``path`` is a directory with a sub-directory named ``prefix...``."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return False
    return any(st.isDirectory() and st.getPath().getName().startswith(prefix) for st in fs.listStatus(p))


def glob_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the directories matching a Hadoop glob pattern."""
    fs, p = _fs_and_path(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return [st.getPath().toString() for st in found if st.isDirectory()]


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible files directly in a directory; none if it doesn't exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isFile() and not st.getPath().getName().startswith(("_", "."))]


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file that readers see only when it is whole."""
    folder, _, name = path.rpartition("/")
    hidden = f"{folder}/_{name}"
    fs, p = _fs_and_path(spark, hidden)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    move(spark, hidden, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder that this process made; on most filesystems, all at once."""
    fs, p = _fs_and_path(spark, source)
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not rename {source} to {target}")
