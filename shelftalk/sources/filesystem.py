"""Small-file I/O and path checks on any Hadoop-compatible file system."""

import json

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _hadoop_path(spark, path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is an existing file rather than a directory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file, or '' if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_state(spark: SparkSession, state_dir: str) -> dict:
    """Return the last state fully written by ``write_state``, or an empty dict if there is none."""
    return _read_latest_state(spark, state_dir)["state"]


def write_state(spark: SparkSession, state_dir: str, state: dict) -> None:
    """Save a small state, alternating between two files so the last survives a partial write."""
    version = _read_latest_state(spark, state_dir)["serial"] + 1
    payload = json.dumps({"serial": version, "state": state})
    write_text_file(spark, f"{state_dir}/state-{version % 2}.json", f"{payload}\n")


def move_part_files(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Move part files to another directory, preserving their relative paths. Idempotent."""
    fs, root = get_filesystem_and_path(spark, source_dir)
    prefix = fs.makeQualified(root).toString()
    listing = fs.listFiles(root, True)
    file_paths = []
    while listing.hasNext():
        file_paths.append(listing.next().getPath())
    for file_path in file_paths:
        if file_path.getName().startswith("part-"):
            target_path = _hadoop_path(
                spark, target_dir + file_path.toString().removeprefix(prefix)
            )
            if not (
                fs.mkdirs(target_path.getParent()) and fs.rename(file_path, target_path)
            ):
                raise OSError(f"could not move {file_path} to {target_path}")


def partition_dir_name(spark: SparkSession, column: str, value: str) -> str:
    """Return the directory name that Spark uses for a partition value."""
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    return catalog_utils.getPartitionPathString(column, value)


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _read_latest_state(spark: SparkSession, state_dir: str) -> dict:
    payloads = (
        read_text_file(spark, f"{state_dir}/state-{slot}.json") for slot in range(2)
    )
    complete_entries = (
        json.loads(payload) for payload in payloads if payload.endswith("\n")
    )
    return max(
        complete_entries,
        key=lambda entry: entry["serial"],
        default={"serial": 0, "state": {}},
    )
