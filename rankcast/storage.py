"""Where intermediate results live: the shared folder that the cluster names in ``spark.checkpoint.dir``.

Nothing is kept on a single executor, so losing one costs only its running tasks.
"""

import tempfile
import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rankcast.errors import RankcastError
from rankcast.functions.sql import quoted

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes, and set it as the checkpoint directory if none is set.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = context.getCheckpointDir()
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
        if not folder:
            if context.master.partition("[")[0] != "local":
                raise RankcastError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="rankcast-")
        if not checkpoint_dir:
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/rankcast/{prefix.replace(' ', '-')}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint, preserving its partitions and their row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def store_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str | int
) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` with the given writer ``options``, and read it back.

    Unlike a checkpoint, the result supports column and partition pruning.
    """
    df.write.options(**options).partitionBy(*partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(quoted, df.columns))
    )
