"""Directory helpers for any Hadoop-compatible file system, and scratch storage that survives executor loss."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Callable
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import session_conf

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_folder_by_frame: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


class Folder:
    """A directory accessed through the Hadoop FileSystem API, for paths and small metadata files only."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def contains(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self) -> list[str]:
        """List entry names in sorted order, skipping those Spark treats as hidden (leading dot or underscore)."""
        if not self.contains(""):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(""))
        )
        return sorted(name for name in entries if not name.startswith((".", "_")))

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_value(self, name: str, default_factory: Callable[[], Any]) -> Any:
        """Return the value stored in a JSON file, initializing the file from ``default_factory`` if it is missing."""
        if not self.contains(name):
            self.write_text(name, json.dumps(default_factory()))
        return json.loads(self.read_text(name))

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.contains(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._files.rename(self._at(old_name), self._at(new_name)):
            raise OSError(f"could not rename {old_name} to {new_name} in {self.path}")

    def create(self) -> Folder:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._at(""))
        return self

    def new_scratch_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._at(name))
        self._files.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    def _remove_scratch(self) -> None:
        """Delete a directory created by ``new_scratch_child`` in this run, without waiting for application exit."""
        self._files.delete(self._at(""), True)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared one that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out: on a cluster no other place is known to be
    visible to all executors and to survive their loss.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that the whole cluster shares"
        )
    return Folder(spark, root or tempfile.gettempdir()).new_scratch_child(
        f"tillstream-{purpose}"
    )


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage like ``checkpoint()``, but computes the DataFrame only once, allows column
    pruning downstream, and gives the optimizer accurate size statistics for choosing a join strategy.
    """
    scratch_dir = Folder(
        df.sparkSession, create_scratch_folder(df.sparkSession, purpose)
    )
    df.write.parquet(f"{scratch_dir.path}/rows")
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(
        f"{scratch_dir.path}/rows"
    )
    _scratch_folder_by_frame[materialized_df] = scratch_dir
    return materialized_df


def repartition_by_size(
    df: DataFrame, size: int, size_per_file: int = 1_000_000
) -> DataFrame:
    """Repartition a DataFrame by its estimated ``size`` (in rows by default) to avoid writing many small files."""
    return df.repartition(max(1, -(-size // size_per_file)))


def materialize_and_clean_shuffles(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame and delete its shuffle files immediately instead of at the next garbage collection."""
    with session_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, purpose)


def replace_materialized(
    old_df: DataFrame, new_df: DataFrame, purpose: str
) -> DataFrame:
    """Materialize the next iteration's result and delete the previous result's scratch directory, if it has one."""
    materialized_df = materialize_and_clean_shuffles(new_df, purpose)
    if scratch_dir := _scratch_folder_by_frame.pop(old_df, None):
        scratch_dir._remove_scratch()
    return materialized_df
