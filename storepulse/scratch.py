"""Intermediate tables that a job writes once, reads again and then removes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from storepulse.session import ensure_checkpoint_dir


class Scratch:
    """A fresh folder under the checkpoint folder, which all executors share.

    Writing a table cuts its lineage: later steps read files that survive the
    loss of any executor.  ``drop`` removes a table that this object wrote.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
        self._written: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table under a new name and return it as read from its files."""
        if name in self._written:
            raise ValueError(f"the table {name} was written before")
        path = f"{self._folder}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables written by this object that nothing will read any more."""
        jvm = self._spark.sparkContext._jvm
        conf = self._spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            if name not in self._written:
                raise ValueError(f"the table {name} was not written here")
            path = jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
            path.getFileSystem(conf).delete(path, True)
            self._written.remove(name)
