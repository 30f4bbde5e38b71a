"""Snapshot archives: ZIP files landed by the fetcher.

Unzipping is the one step Spark has no built-in expression for, so it runs
in Python over Arrow batches (mapInPandas). The functions handed to Spark are
built by factories and use only the standard library, so executors can run
them without importing this package.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import types as T

def read_member(blob: bytes, name: str) -> tuple[str | None, bytes | None]:
    """The bytes of an archive's member, or why there are none: 'bad_archive' or 'no_member'."""
    import io
    import lzma
    import zipfile
    import zlib

    try:
        archive = zipfile.ZipFile(io.BytesIO(blob))
        info = next((x for x in archive.infolist() if x.filename == name), None)
        return ("no_member", None) if info is None else (None, archive.read(info))
    except (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError,
            NotImplementedError, RuntimeError, ValueError, TypeError):
        return "bad_archive", None


def _member_lister(chunk_bytes: int):
    """Batch function: one row per decompressible entry of every readable archive."""

    def expand(batches):
        import io
        import lzma
        import zipfile
        import zlib

        import pandas as pd

        def frame(rows):
            return pd.DataFrame(rows, columns=["path", "member", "size", "content"])

        for pdf in batches:
            rows, size = [], 0
            for path, blob in zip(pdf["path"], pdf["content"]):
                try:
                    archive = zipfile.ZipFile(io.BytesIO(blob))
                    infos = archive.infolist()
                except (zipfile.BadZipFile, EOFError, OSError, ValueError, TypeError):
                    continue
                for info in infos:
                    try:
                        data = archive.read(info)
                    except (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError,
                            NotImplementedError, RuntimeError, ValueError):
                        continue
                    rows.append((path, info.filename, len(data), data))
                    size += len(data)
                    if size >= chunk_bytes:
                        yield frame(rows)
                        rows, size = [], 0
            if rows:
                yield frame(rows)

    return expand


# Target size of one output batch of decompressed bytes.
CHUNK_BYTES = 32 * 1024 * 1024


MEMBER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


# Archives that one task unzips and parses.
ARCHIVES_PER_TASK = 16


def spread(df: DataFrame) -> DataFrame:
    """Deal archives evenly to tasks: to every core, and about ARCHIVES_PER_TASK to each task.

    A document has many times the bytes of its archive, and its rows have more still. One split
    of a large table would give a task thousands of documents, so the number of tasks follows
    the number of archives, not that of splits.

    Archives of one election go to the same tasks as far as that allows. They list the same
    booths and candidates, so what a task adds up per count has the size of one election's
    counts, not of all that its documents hold.
    """
    tasks = df.sparkSession.sparkContext.defaultParallelism
    if not df.isStreaming:
        tasks = max(tasks, math.ceil(df.count() / ARCHIVES_PER_TASK))
        if "election" in df.columns:
            return df.repartitionByRange(tasks, "election", "path")
    return df.repartition(tasks)


def expand_archives(archives: DataFrame) -> DataFrame:
    """One row per entry of every readable ZIP: path, member, size, content.

    Unreadable archives and entries that fail to decompress give no rows.
    """
    return spread(archives.select("path", "content")).mapInPandas(
        _member_lister(CHUNK_BYTES), MEMBER_SCHEMA)
