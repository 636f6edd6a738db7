"""Files and tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickguard.session import new_run_folder


def write_shared_file(spark: SparkSession, name: str, data: bytes) -> None:
    """Write a small file to the shared folder and have every executor fetch a copy.

    Tasks find their copy with ``SparkFiles.get(name)``.
    """
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(f"{new_run_folder(spark, 'files')}/{name}")
    out = target.getFileSystem(sc._jsc.hadoopConfiguration()).create(target, True)
    try:
        for start in range(0, len(data), 1 << 22):
            out.write(bytearray(data[start:start + (1 << 22)]))
    finally:
        out.close()
    sc.addFile(target.toString())


def written(frame: DataFrame, job: str) -> DataFrame:
    """The same rows, read back from a table in the shared folder.

    That cuts the lineage, and a lost executor takes none of the rows with it.
    """
    spark = frame.sparkSession
    path = new_run_folder(spark, job)
    frame.write.parquet(path)
    release_exchanges(spark)
    return spark.read.schema(frame.schema).parquet(path)


def release_exchanges(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished jobs now.

    Spark deletes them when the driver's JVM has collected the plans that made them,
    which may be long after a job of many steps has filled the executors' disks.
    """
    spark.sparkContext._jvm.System.gc()
