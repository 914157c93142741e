"""Session helpers: building a session and finding the shared work folder.

Jobs that write (snapshot loads, exports, streaming sinks) need a folder that
every executor can reach.  On a cluster that folder is the one named by
``spark.checkpoint.dir``; the library reads it from the session and never
falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.transitlake.outputDir"


def build_session(app_name: str = "transitlake", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on.

    Adaptive query execution re-plans joins at runtime from measured sizes
    (broadcasting a side only when it is really small), coalesces small shuffle
    partitions and splits skewed ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.conf.get(CHECKPOINT_CONF, None)
    if not checkpoint:
        checkpoint = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not checkpoint:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (or {OUTPUT_CONF}) to a folder shared by all executors")
    return checkpoint.rstrip("/") + "/transitlake"


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def checkpoint_table_dir(spark: SparkSession) -> str:
    """A fresh folder under ``spark.checkpoint.dir`` for tables written to cut lineage."""
    checkpoint = spark.conf.get(CHECKPOINT_CONF, None) or \
        spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not checkpoint:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    return f"{checkpoint.rstrip('/')}/transitlake-tables/{uuid.uuid4().hex}"


def stored_table(df: DataFrame) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return it as read back,
    so that loops neither repeat earlier steps nor carry their plans along."""
    path = checkpoint_table_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def bucketed_table(df: DataFrame, *columns: str) -> Iterator[DataFrame]:
    """``df`` written under the shared checkpoint folder in buckets of ``columns``, so
    that joins and windows by them need not shuffle it again.

    Only inside the ``with`` block: the catalog knows the table no longer than that."""
    spark = df.sparkSession
    name, buckets = f"transitlake_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(buckets, *columns).write.format("parquet").option("path", checkpoint_table_dir(spark))
     .bucketBy(buckets, *columns).saveAsTable(name))
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
