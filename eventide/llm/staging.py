"""Intermediate tables in the cluster's shared folder, and the session settings that
keep batches of long texts small.

A staged table is written once through Spark's commit protocol and read back, which cuts
the lineage: a lost executor costs its running tasks, never the steps before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide import session

#: Documents handed to a Python worker at once. Texts average a few kilobytes and may
#: reach megabytes, so a batch is far smaller than Spark's default of 10,000 rows.
TEXTS_PER_BATCH = 1000


def prepare(spark: SparkSession) -> SparkSession:
    """Settings every operator relies on; also makes ``DataFrame.checkpoint`` usable."""
    session.prepare(spark)
    session.checkpoint_root(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
    return spark


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back."""
    spark = df.sparkSession
    path = session.new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Staged tables of one run that can be deleted before the run ends."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: list[str] = []

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        path = session.new_run_dir(self.spark, label)
        self._paths.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Delete the folders this object wrote; nothing may read them afterwards."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self._paths:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)
        self._paths.clear()
