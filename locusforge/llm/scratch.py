"""Tables an operator writes between its steps, in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locusforge.session import work_path


class Scratch:
    """A new folder for the intermediate tables of one operator call.

    A written table is computed once however often it is read, and it cuts the lineage:
    a lost executor costs a re-read of its rows, not a re-run of earlier steps.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_path(spark, name)
        self.saved: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a new table and return it as read back."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self.saved.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this object saved and nothing reads any more."""
        self.saved.remove(name)
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
