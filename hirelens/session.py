"""Session helpers: where durable intermediate results go."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Durable intermediate tables (lineage cuts, stream checkpoints) are written
    under it, so they survive the loss of any executor. The setting is read
    from the session. When it is unset on a cluster this is an error, because
    a machine-local folder is not visible to the other executors. In local
    mode all executor threads share one disk, so a fresh folder is taken.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not root and jdir.isDefined():
        root = jdir.get()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="hirelens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint root for one intermediate table."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared checkpoint folder.

    Used where a plan must see the same rows twice (for example ids made by
    ``monotonically_increasing_id`` after a sort): the checkpoint pins them.
    """
    checkpoint_root(df.sparkSession)
    # Writing a checkpoint runs its own job over the input; keeping the input
    # cached meanwhile spares computing it twice.
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
