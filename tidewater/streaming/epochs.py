"""Batch outputs versioned by micro-batch id, so a retried batch is applied exactly once.

A sink writes the outputs of micro-batch ``N`` below ``<root>/<part>/epoch=N``
and marks the batch complete by writing its last part.  A retry of ``N`` finds
the batch complete and skips it, or finds it incomplete and recomputes every
part from the newest complete batch before ``N``, which has not changed.
Every write goes to a new ``attempt=`` folder, so nothing is overwritten or
deleted; the newest complete attempt is the one read (attempts of one batch
hold the same rows, as they are computed from the same inputs).  The folders
belong to one checkpoint: a new checkpoint restarts the ids at 0, so it needs
a new root.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def epoch_path(root: str, part: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/{part}/epoch={epoch:012d}"


def _complete_attempts(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("attempt=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), MARKER)):
            out.append(name)
    return sorted(out)


def is_complete(spark: SparkSession, root: str, part: str, epoch: int) -> bool:
    return bool(_complete_attempts(spark, epoch_path(root, part, epoch)))


def epoch_ids(spark: SparkSession, root: str, part: str) -> list[int]:
    """Ids of batches with any output folder for ``part`` (one listing, no completeness checks), ascending."""
    fs, p = _fs(spark, f"{root.rstrip('/')}/{part}")
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    return sorted(int(n[len("epoch="):]) for n in names if n.startswith("epoch="))


def newest_complete(spark: SparkSession, root: str, part: str, candidates: list[int]) -> int | None:
    """The greatest id in ``candidates`` whose ``part`` output is complete, checking from the top down."""
    for e in sorted(candidates, reverse=True):
        if is_complete(spark, root, part, e):
            return e
    return None


def complete_epochs(spark: SparkSession, root: str, part: str) -> list[int]:
    """Ids of batches whose ``part`` output is complete, ascending."""
    fs, p = _fs(spark, f"{root.rstrip('/')}/{part}")
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("epoch=") and _complete_attempts(spark, str(st.getPath())):
            out.append(int(name[len("epoch="):]))
    return sorted(out)


def latest_complete(spark: SparkSession, root: str, part: str, before: int | None = None) -> int | None:
    """The newest complete batch before ``before``; usually one check, as batches complete in order."""
    return newest_complete(spark, root, part, [e for e in epoch_ids(spark, root, part) if before is None or e < before])


def new_version_path(folder: str, prefix: str = "attempt") -> str:
    """A folder name below ``folder`` that sorts after every earlier one and never collides."""
    return f"{folder.rstrip('/')}/{prefix}={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_epoch(df: DataFrame, root: str, part: str, epoch: int) -> None:
    """Write one batch's output as a new attempt; the Parquet committer writes the completion marker last."""
    df.write.mode("errorifexists").parquet(new_version_path(epoch_path(root, part, epoch)))


def attempt_path(spark: SparkSession, root: str, part: str, epoch: int) -> str:
    """The folder that holds a complete batch's output."""
    folder = epoch_path(root, part, epoch)
    attempts = _complete_attempts(spark, folder)
    if not attempts:
        raise FileNotFoundError(f"no complete output in {folder}")
    return f"{folder}/{attempts[-1]}"


def read_epoch(spark: SparkSession, root: str, part: str, epoch: int, schema: StructType | None = None) -> DataFrame:
    """One batch's output; a caller that knows its ``schema`` saves the look into the files."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(attempt_path(spark, root, part, epoch))


def read_epochs(spark: SparkSession, root: str, part: str, ids: list[int]) -> DataFrame | None:
    """The outputs of several batches as one scan (one file listing, one plan node)."""
    if not ids:
        return None
    return spark.read.parquet(*[attempt_path(spark, root, part, e) for e in ids])
