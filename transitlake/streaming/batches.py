"""Exactly-once micro-batch output for ``foreachBatch`` sinks.

A micro-batch may run again after a failure: Spark logs a batch's input
before processing it and replays the same input under the same batch id until
the batch is committed.  Each batch therefore writes into its own folder
``batch_id=<n>/attempt=<uuid>``; a replay first checks whether an earlier
attempt of that batch committed (Spark's committer writes ``_SUCCESS`` last)
and, if so, writes nothing.  An attempt cut short leaves only Spark's hidden
``_temporary`` folder, which readers ignore, so nothing has to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch_id"


def _filesystem(uri: str):
    from pyarrow import fs
    return fs.FileSystem.from_uri(uri)


def batch_committed(out_dir: str, batch_id: int) -> bool:
    """Whether some attempt of ``batch_id`` finished writing under ``out_dir``."""
    from pyarrow import fs
    filesystem, root = _filesystem(f"{out_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id:012d}")
    info = filesystem.get_file_info(root)
    if info.type == fs.FileType.NotFound:
        return False
    for entry in filesystem.get_file_info(fs.FileSelector(root, recursive=True)):
        if entry.base_name == "_SUCCESS" and "/_temporary" not in entry.path:
            return True
    return False


def write_batch_once(df: DataFrame, out_dir: str, batch_id: int) -> bool:
    """Write a micro-batch's rows unless an attempt of it already committed."""
    if batch_committed(out_dir, batch_id):
        return False
    target = f"{out_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id:012d}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target)
    return True


def committed_attempts(out_dir: str) -> dict[int, str]:
    """{batch id: folder} of the committed attempt of every batch under ``out_dir``."""
    from pyarrow import fs
    filesystem, root = _filesystem(out_dir.rstrip("/"))
    if filesystem.get_file_info(root).type == fs.FileType.NotFound:
        return {}
    found: dict[int, str] = {}
    for entry in filesystem.get_file_info(fs.FileSelector(root, recursive=True)):
        if entry.base_name != "_SUCCESS" or "/_temporary" in entry.path:
            continue
        attempt = entry.path.rsplit("/", 1)[0]
        batch = attempt.rsplit("/", 2)[-2]
        if batch.startswith(f"{BATCH_COLUMN}="):
            found.setdefault(int(batch.split("=", 1)[1]), attempt)
    prefix = out_dir.rstrip("/")[: len(out_dir.rstrip("/")) - len(root)]
    return {b: prefix + path for b, path in found.items()}


def read_batches(spark: SparkSession, out_dir: str, schema: StructType,
                 before: int | None = None) -> DataFrame:
    """Rows of the committed attempts (optionally only of batches before ``before``).

    Only attempts that finished writing are read, so a write cut short can
    never add rows twice."""
    folders = [path for batch, path in sorted(committed_attempts(out_dir).items())
               if before is None or batch < before]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
