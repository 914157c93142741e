"""Unpacking landed feed archives.

Feeds land as zip archives.  A zip cannot be split, so the job scales across
archives: the archive paths are listed with Spark's ``binaryFile`` source
(without reading their content on the driver), spread over tasks, and each
task streams its archives' members to shared storage through Arrow's file
system layer (local disk, HDFS or object stores alike).  Each member is
copied in chunks, so no archive or member has to fit in memory.

Member names that would land outside the output folder (absolute paths,
``..`` segments) are refused and not listed.
"""

from __future__ import annotations

import posixpath
import zipfile
from os.path import commonprefix
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.sources.paths import filesystem

MANIFEST_SCHEMA = "archive string, member string, data_rows bigint"
CHUNK = 8 << 20


def safe_member_path(member: str) -> str | None:
    """The member's path relative to the output folder, or None when it
    would escape it."""
    name = member.replace("\\", "/")
    if name.startswith("/") or (len(name) > 1 and name[1] == ":"):
        return None
    parts = [p for p in name.split("/") if p not in ("", ".")]
    if not parts or any(p == ".." for p in parts):
        return None
    return posixpath.join(*parts)


def _unpack_batches(out_dir: str):
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out_fs, out_root = filesystem(out_dir)
        for batch in batches:
            rows = []
            for path, archive in zip(batch["path"], batch["archive"], strict=True):
                in_fs, in_path = filesystem(path)
                with in_fs.open_input_file(in_path) as raw, zipfile.ZipFile(raw) as zf:
                    for info in zf.infolist():
                        if info.is_dir():
                            continue
                        rel = safe_member_path(info.filename)
                        if rel is None:
                            continue
                        target = f"{out_root}/{archive}/{rel}"
                        out_fs.create_dir(posixpath.dirname(target), recursive=True)
                        lines, last = 0, b"\n"
                        with zf.open(info) as src, out_fs.open_output_stream(target) as dst:
                            while chunk := src.read(CHUNK):
                                lines += chunk.count(b"\n")
                                last = chunk[-1:]
                                dst.write(chunk)
                        if info.file_size and last != b"\n":
                            lines += 1
                        rows.append((archive, info.filename, max(lines - 1, 0)))
            yield pd.DataFrame(rows, columns=["archive", "member", "data_rows"])
    return unpack


def unpack_feed_archives(spark: SparkSession, archives: str, out_dir: str,
                         partitions: int | None = None) -> DataFrame:
    """Expand every zip matching ``archives`` under ``out_dir/<archive>/``.

    Returns one row per (archive, member): the archive's file name (with its
    path below the folder that all archives share, if they lie in several), the
    member name as stored and its data rows (lines after the header; fields are
    assumed not to contain line breaks).  The unpacking runs when the result
    is evaluated; evaluate it once (for example by writing it).  ``out_dir``
    must be new or empty, so every file under it belongs to this run (a
    retried task rewrites only its own members)."""
    from pyarrow import fs
    out_fs, out_root = filesystem(out_dir)
    info = out_fs.get_file_info(out_root)
    if info.type != fs.FileType.NotFound and out_fs.get_file_info(fs.FileSelector(out_root)):
        raise ValueError(f"output folder {out_dir} is not empty")
    paths = (spark.read.format("binaryFile").option("pathGlobFilter", "*.[zZ][iI][pP]")
             .load(archives).select("path"))
    ends = paths.agg(F.min("path"), F.max("path")).first()
    shared = commonprefix([end or "" for end in ends]).rpartition("/")[0]
    paths = paths.withColumn("archive", F.expr(f"substring(path, {len(shared) + 2})"))
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    return paths.repartition(n, F.col("path")).mapInPandas(_unpack_batches(out_dir),
                                                           MANIFEST_SCHEMA)
