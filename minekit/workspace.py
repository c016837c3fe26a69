"""Where jobs keep their durable intermediate state.

Iterative jobs persist every finished step (itemset levels, factor tables,
merged batches) so that a stopped run resumes, and cut lineage by writing
tables rather than by ``localCheckpoint`` (which does not survive the loss
of an executor).  All of it lives below the shared folder the cluster names
in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    directory).  The library never invents a machine-local fallback: a
    cluster must name a folder that every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; minekit keeps job state there")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _code_version() -> str:
    """A digest of this library's source, so stored state of other code is never reused."""
    digest = hashlib.sha1()
    package = os.path.dirname(os.path.abspath(__file__))
    for folder, _, files in sorted(os.walk(package)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(fh.read())
    return digest.hexdigest()[:12]


CODE_VERSION = _code_version()
# Session setting that separates runs which must not share stored state
# (for example two timed runs of the same job on the same data).
RUN_TAG = "spark.minekit.run.tag"
# Layout of state that outlives library versions.
STATE_VERSION = 3


def input_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, length and modification time of every file below ``path``, in order of name."""
    fs, p = _hadoop_path(spark, path)
    found = []
    if fs.exists(p):
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return sorted(found)


def _folder(spark: SparkSession, job: str, identity: dict) -> str:
    identity["_tag"] = spark.conf.get(RUN_TAG, "")
    digest = hashlib.sha1(json.dumps(identity, sort_keys=True, default=str).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/minekit/{job}/{digest}"


def job_dir(spark: SparkSession, job: str, tables: Iterable[str] = (), **identity) -> str:
    """A folder for one job, keyed by the job name and what it was run on.

    Two runs with the same identity (parameters, library version and the files of ``tables``
    in the folder ``data``) share the folder, which is what lets a stopped run
    resume.  When any of these files changes, the job starts anew.
    """
    identity["_code"] = CODE_VERSION
    if "data" in identity:
        identity["_files"] = [input_files(spark, f"{identity['data'].rstrip('/')}/{table}.parquet") for table in tables]
    return _folder(spark, job, identity)


def following_dir(spark: SparkSession, job: str, path: str) -> str:
    """A folder for a job that follows the growing table at ``path``.

    It stays the same, over library versions too, while files only come in addition.  Once a file that an earlier
    run saw has changed or gone, what was merged from it is void, and the job gets a new folder.
    """
    root = _folder(spark, job, {"path": path, "_state": STATE_VERSION})
    files = {tuple(f) for f in input_files(spark, path) if not f[0].rsplit("/", 1)[-1].startswith(("_", "."))}
    schema = "name string, length long, modified long"
    number = max(numbered_dirs_any(spark, root, "follows="), default=0)
    seen: set[tuple[str, int, int]] = set()
    if number:
        versions = numbered_dirs(spark, f"{root}/follows={number}/seen", "v=")
        seen = {tuple(r) for v in versions for r in spark.read.parquet(f"{root}/follows={number}/seen/v={v}").collect()}
    if not number or seen - files:
        number, versions, seen = number + 1, [], set()
    folder = f"{root}/follows={number}"
    if files - seen or not versions:  # one short row for each new file
        new = spark.createDataFrame(sorted(files - seen), schema).coalesce(1)
        write_table(new, f"{folder}/seen/v={max(versions, default=0) + 1}")
    return folder


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder was fully written (it holds ``_SUCCESS``)."""
    return exists(spark, f"{path}/{SUCCESS}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def numbered_dirs(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers n of the complete sub-folders ``<prefix><n>`` of ``path``, ascending."""
    pattern = re.compile(rf"^{re.escape(prefix)}(\d+)$")
    found = []
    for name in list_dirs(spark, path):
        m = pattern.match(name)
        if m and is_complete(spark, f"{path}/{name}"):
            found.append(int(m.group(1)))
    return sorted(found)


def numbered_dirs_any(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers n of all sub-folders ``<prefix><n>`` of ``path``, ascending."""
    pattern = re.compile(rf"^{re.escape(prefix)}(\d+)$")
    return sorted(int(m.group(1)) for m in (pattern.match(n) for n in list_dirs(spark, path)) if m)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and read it back.

    Reading the written table back cuts the lineage, so later steps of an
    iterative job start from stored data instead of recomputing.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once, as a table in a new folder below the checkpoint folder."""
    return write_table(df, f"{checkpoint_root(df.sparkSession)}/minekit/steps/{uuid.uuid4().hex}")


def stored_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` as a table at ``path``; a complete table found there is read instead."""
    return df.sparkSession.read.parquet(path) if is_complete(df.sparkSession, path) else write_table(df, path)


# So many versions of a growing table are merged into one.
VERSIONS_MERGED = 8


def _batches_in(version: int) -> int:
    """How many batches, up to its own, a version of a growing table holds: the largest power of ``VERSIONS_MERGED`` that divides it."""
    n = 1
    while version % (n * VERSIONS_MERGED) == 0:
        n *= VERSIONS_MERGED
    return n


def versions_up_to(version: int) -> list[int]:
    """The versions of a growing table that together hold the batches 1 to ``version``, each once; newest first.

    A table that is written anew with every batch costs the square of their number.  Here version n
    holds batch n only, or, if n is a multiple of ``VERSIONS_MERGED``, also what the versions just before it hold.
    So a row is written once for each power of ``VERSIONS_MERGED`` up to the number of batches, and few versions are read.
    """
    found = []
    while version > 0:
        found.append(version)
        version -= _batches_in(version)
    return found


def versions_merged_into(version: int) -> list[int]:
    """The earlier versions of a growing table that this one takes in besides its own batch."""
    return [v for v in versions_up_to(version - 1) if v > version - _batches_in(version)]
