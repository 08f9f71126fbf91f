"""Tables that a job writes on its way, in the folder all executors share."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under ``spark.checkpoint.dir``.

    Only a local session without that setting, as in tests, gets a temporary folder; executors on other machines
    would not see its files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root.rstrip('/')}/tidemark-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back: cuts its lineage, survives lost executors."""
    path = shared_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _PATHS[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` wrote in this process, once nothing reads it any more."""
    path = _PATHS.pop(table)
    context = table.sparkSession.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(context._jsc.hadoopConfiguration()).delete(place, True)


def in_written_order(docs: DataFrame) -> DataFrame:
    """The rows of a stored table in the order in which they were written; Spark itself reads large files first."""
    name = F.col("_metadata.file_name")
    # Numbers of files have five digits or more, so longer names come later.
    placed = docs.select("*", F.length(name).alias("_length"), name.alias("_file"), F.col("_metadata.row_index").alias("_row"))
    place = ["_length", "_file", "_row"]
    return placed.repartitionByRange(*place).sortWithinPartitions(*place).drop(*place)
