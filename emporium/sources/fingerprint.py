"""Source fingerprints: byte size and SHA-256 of every input file.

Files are listed with Spark's ``binaryFile`` source without reading their
content, then hashed in parallel, one file per task slot, by streaming each
file in chunks through ``pyarrow.fs``. SHA-256 is sequential within a file,
so a file cannot be split, but no file is ever loaded whole into memory and
there is no size cap.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "file string, bytes bigint, sha256 string"

_CHUNK = 8 * 1024 * 1024


class SourceChangedError(ValueError):
    """Raised when an input file changed during or between attempts of one run."""


def _hash_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyarrow import fs as pafs
    for batch in batches:
        digests = []
        for uri in batch["path"]:
            filesystem, path = pafs.FileSystem.from_uri(uri)
            digest = hashlib.sha256()
            with filesystem.open_input_stream(path) as stream:
                while True:
                    chunk = stream.read(_CHUNK)
                    if not chunk:
                        break
                    digest.update(chunk)
            digests.append(digest.hexdigest())
        yield pd.DataFrame({"path": batch["path"], "bytes": batch["length"],
                            "sha256": digests})


def file_manifest(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """One row per file under ``paths``: path relative to ``root``, bytes and SHA-256.

    The hashing function is shipped to executors by value, so executors do not
    need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load(paths).select("path", "length"))
    hashed = (listing.repartition(F.col("path"))
              .mapInPandas(_hash_files, "path string, bytes bigint, sha256 string"))
    prefix = F.regexp_replace(F.col("path"), r"^(file:)?/*", "/")
    root_norm = "/" + root.replace("file:", "").strip("/") + "/"
    return hashed.select(
        F.when(prefix.startswith(root_norm), F.substring(prefix, len(root_norm) + 1, 1 << 20))
        .otherwise(F.col("path")).alias("file"),
        F.col("bytes").cast("long").alias("bytes"), "sha256")


def manifest_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Files added, removed or changed between two manifests."""
    b = before.select("file", F.col("bytes").alias("b_bytes"), F.col("sha256").alias("b_sha"))
    a = after.select("file", F.col("bytes").alias("a_bytes"), F.col("sha256").alias("a_sha"))
    return (b.join(a, "file", "full_outer")
            .where(~F.col("b_sha").eqNullSafe(F.col("a_sha"))
                   | ~F.col("b_bytes").eqNullSafe(F.col("a_bytes"))))


def require_unchanged(before: DataFrame, after: DataFrame) -> None:
    changed = manifest_changes(before, after).limit(20).collect()
    if changed:
        raise SourceChangedError("inputs changed during the run: "
                                 + ", ".join(r["file"] for r in changed))
