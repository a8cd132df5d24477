"""Folder trees of small files. Tasks list the folders and read the files, so that no list
of all names passes through the driver, however many there are. Folders may lie in any store
that ``pyarrow.fs`` opens; names may hold any characters, colons included."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRY_DDL = "path string, modificationTime timestamp, length bigint, is_folder boolean"
FILE_DDL = "path string, modificationTime timestamp, length bigint, content binary"
#: Files that one task reads, and bytes of content that it holds at once.
FILES_PER_TASK, HELD_BYTES = 20_000, 1 << 24


def _store(folder: str):
    """The file system of a folder, and what stands before its own paths in those given."""
    from pyarrow import fs

    if folder.startswith(("/", "file:/")):
        return fs.LocalFileSystem(), "file:" if folder.startswith("file:") else ""
    store, path = fs.FileSystem.from_uri(folder)
    return store, folder.removesuffix(path)


def _hidden(name: str) -> bool:
    """Names that Spark's readers pass over: unfinished and bookkeeping files."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name) or name.endswith("._COPYING_")


def list_tree(spark: SparkSession, folder: str, log: str) -> DataFrame:
    """``(path, modificationTime, length)`` of every file in a folder and those below it.
    The tree is listed level by level into ``log``, many folders at a time."""
    root = folder.rstrip("/")

    def entries(batches):
        import pandas as pd
        from pyarrow import fs

        store, prefix = _store(root)
        for rows in batches:
            for path in rows["path"]:
                found = store.get_file_info(fs.FileSelector(path.removeprefix(prefix)))
                kept = [x for x in found if not _hidden(x.base_name)]
                for i in range(0, len(kept), FILES_PER_TASK):
                    yield pd.DataFrame({
                        "path": [f"{path}/{x.base_name}" for x in kept[i : i + FILES_PER_TASK]],
                        "modificationTime": pd.to_datetime([x.mtime_ns for x in kept[i : i + FILES_PER_TASK]], utc=True).floor("us"),
                        "length": [x.size or 0 for x in kept[i : i + FILES_PER_TASK]],
                        "is_folder": [x.type == fs.FileType.Directory for x in kept[i : i + FILES_PER_TASK]],
                    })

    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    level, count, depth = spark.createDataFrame([(root,)], "path string"), 1, 0
    while count:
        level.repartition(min(count, most)).mapInPandas(entries, ENTRY_DDL).write.mode("overwrite").parquet(f"{log}/depth={depth}")
        level = spark.read.schema(ENTRY_DDL).parquet(f"{log}/depth={depth}").where("is_folder").select("path")
        count, depth = level.count(), depth + 1
    listed = spark.read.schema(ENTRY_DDL).parquet(*[f"{log}/depth={d}" for d in range(depth)])
    return listed.where(~F.col("is_folder")).drop("is_folder")


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """Add the ``content`` of each listed file of a folder tree."""

    def contents(batches) -> Iterator:
        store, prefix = _store(folder)

        def content(path: str) -> bytes:
            with store.open_input_stream(path.removeprefix(prefix)) as file:
                return file.read()

        for rows in batches:
            for _, part in rows.groupby(rows["length"].cumsum() // HELD_BYTES):
                yield part.assign(content=[content(path) for path in part["path"]])

    spread = files.repartition(-(-files.count() // FILES_PER_TASK) or 1)
    return spread.select("path", "modificationTime", "length").mapInPandas(contents, FILE_DDL)
