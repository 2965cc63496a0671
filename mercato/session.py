"""Session helpers: the shared checkpoint folder and per-run work folders.

Jobs that cut lineage, keep streaming state or write intermediate tables use
the folder the cluster names in ``spark.checkpoint.dir``.  Only where that is
unset and Spark runs in one local process is a temporary folder taken.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; on a cluster it must be set."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", spark.conf.get("spark.master", "")):
        root = tempfile.mkdtemp(prefix="mercato-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: name a folder shared by all executors "
            "(for example on HDFS or object storage) in the session configuration"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of a job under the shared checkpoint folder.

    Each call without ``run_id`` returns a new folder, so runs never share
    state; pass the same ``run_id`` to resume a stopped stream.
    """
    return f"{checkpoint_root(spark)}/{job}/{run_id or uuid.uuid4().hex}"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, changelog
    checkpoints) unless the session already names a state store provider.

    The store does not count its rows, which would look up every key once more as it is written.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a parquet table at ``path`` and return it read back.

    Cuts the lineage like ``DataFrame.checkpoint()`` does, but computes the
    input once (a reliable checkpoint computes it a second time to write it)
    and leaves a table any executor can re-read after a failure.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
