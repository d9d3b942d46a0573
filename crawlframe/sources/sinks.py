"""Writers: stored capture tables, exports and body files.

Stored capture tables are Parquet, partitioned by ``year`` (replay captures)
or ``crawl_id`` (crawl captures), with microsecond timestamps, and each file
sorted by ``(urlkey, timestamp)`` so that a host or domain scope is a key
range that skips row groups.  Writes overwrite their target, so a rerun
replaces a table instead of appending to it.
"""

from __future__ import annotations

import sys
import uuid

import pandas as pd
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Body export runs Python on the executors; ship this module's code with it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _micros(df: DataFrame) -> None:
    df.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def write_capture_table(df: DataFrame, path: str, partition_col: str, keep_others: bool = False) -> None:
    """Write captures partitioned by ``partition_col``; with ``keep_others``,
    stored partitions that ``df`` has no rows for stay as they are.

    A range shuffle on ``(partition_col, urlkey, timestamp)`` gives each task
    one contiguous key range, so files are few per partition value, sorted,
    and a hot key is spread over several tasks instead of one.
    """
    _micros(df)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, partition_col, "urlkey", "timestamp").sortWithinPartitions(
        partition_col, "urlkey", "timestamp"
    )
    replaced = "dynamic" if keep_others else "static"
    ordered.write.mode("overwrite").option("partitionOverwriteMode", replaced).partitionBy(partition_col).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    _micros(df)
    df.write.mode("overwrite").parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row; timestamps written as UTC ISO text."""
    df.write.mode("overwrite").option("header", True).option(
        "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
    ).csv(path)


def body_file_name(line_id: int) -> str:
    """Relative path of the body file of a capture: a function of its line
    id alone, fanned out over 256 folders to keep folders small."""
    return f"{line_id & 0xFF:02x}/{line_id}.body"


def _write_file(files: FileSystem, path: str, data: bytes) -> None:
    """Write under a name of this attempt's own, then rename, so that a retried or
    speculative task never leaves a part of a file under the final name."""
    attempt = f"{path}.{uuid.uuid4().hex}.part"
    try:
        with files.open_output_stream(attempt) as out:
            out.write(data)
        files.move(attempt, path)
    except BaseException:
        if files.get_file_info(attempt).type == FileType.File:
            files.delete_file(attempt)
        raise


def _write_bodies(target: str):
    def write(batches):
        files, root = _files_at(target)
        folders = set()
        for pdf in batches:
            rel, sizes = [], []
            for line_id, body in zip(pdf["line_id"], pdf["body"]):
                name = body_file_name(int(line_id))
                folder = f"{root}/{name}".rsplit("/", 1)[0]
                if folder not in folders:
                    files.create_dir(folder, recursive=True)
                    folders.add(folder)
                data = bytes(body) if body is not None else b""
                _write_file(files, f"{root}/{name}", data)
                rel.append(name)
                sizes.append(len(data))
            yield pd.DataFrame(
                {
                    "line_id": pdf["line_id"],
                    "url": pdf["url"],
                    "timestamp": pdf["timestamp"],
                    "path": rel,
                    "byte_count": pd.Series(sizes, dtype="int64"),
                }
            )

    return write


MANIFEST_SCHEMA = "line_id bigint, url string, timestamp timestamp, path string, byte_count bigint"


def export_bodies(df: DataFrame, target: str) -> DataFrame:
    """Write one file per row of ``df`` (``line_id, url, timestamp, body``)
    under ``target``, a path or the address of a store that ``pyarrow.fs`` opens (``hdfs:``,
    ``s3:``, ``gs:``, ``file:``), and return the manifest rows (lazy: the files are
    written when the manifest is computed).  File names depend on the line id
    only, so a rerun rewrites the same files with the same bytes."""
    rows = df.select("line_id", "url", "timestamp", "body")
    return rows.mapInPandas(_write_bodies(target), MANIFEST_SCHEMA)


def _files_at(target: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(target) if "://" in target or target.startswith("file:") else (LocalFileSystem(), target)


def _write_members(target: str):
    def write(batches):
        files, root = _files_at(target)
        files.create_dir(root, recursive=True)
        name, end = f"records-{TaskContext.get().partitionId():05d}.warc.gz", 0
        attempt = f"{root}/{name}.{uuid.uuid4().hex}.part"
        try:
            with files.open_output_stream(attempt, compression=None) as out:
                for pdf in batches:
                    sizes = pdf["member"].map(len)
                    for member in pdf["member"]:
                        out.write(member)
                    placed = pdf[["filename", "offset"]].assign(new_filename=name, new_offset=end + sizes.cumsum() - sizes, new_length=sizes)
                    end += int(sizes.sum())
                    yield placed
            files.move(attempt, f"{root}/{name}")
        except BaseException:
            if files.get_file_info(attempt).type == FileType.File:
                files.delete_file(attempt)
            raise

    return write


def write_warc_files(records: DataFrame, target: str, files: int) -> DataFrame:
    """Write records (``filename, offset, member``: one whole gzip member each) one after
    another into ``files`` new WARC files under ``target``, and return where each one went
    (lazy, as in :func:`export_bodies`).

    Which file a record goes to, and its place there, depend on its old place only.  So a
    task that runs again writes the same bytes, and a rerun with as many files replaces
    all of them, also those that get no record now."""
    file = F.pmod(F.xxhash64("filename", "offset"), F.lit(files)).cast("int")
    dealt = records.select("filename", "offset", "member").repartitionById(files, file).sortWithinPartitions("filename", "offset")
    return dealt.mapInPandas(_write_members(target), "filename string, offset bigint, new_filename string, new_offset bigint, new_length bigint")
