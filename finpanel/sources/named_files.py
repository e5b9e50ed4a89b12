"""A Spark data source that writes text files under names taken from the rows.

Spark names its own part files, so one file per company used to need a rename for each of
them. Here the tasks that write the rows also give the files their names.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

# What a file name can hold as it is; other characters are percent-encoded.
NAME_CHARACTERS = " !#$&'()+,;=@[]^{}~"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds `path`, and the path there."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path if rest.startswith("//") else f"{scheme}://{rest}")


@dataclass
class FilesWritten(WriterCommitMessage):
    files: int


class NamedFilesWriter(DataSourceArrowWriter):
    """Takes rows (file, header, line), those of one file together; the first one's header
    opens the file. A file is written beside the others and moved to its name when it is
    complete, so an attempt that is lost or repeated leaves no half file. The commit moves
    the whole folder to `path`."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.staged = f"{self.path}-writing-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> FilesWritten:
        store, staged = open_store(self.staged)
        store.create_dir(f"{staged}/named")
        store.create_dir(f"{staged}/open")
        name, out, part, files = None, None, "", 0

        def finish() -> None:
            if out is not None:
                out.close()
                store.move(part, f"{staged}/named/{quote(name, safe=NAME_CHARACTERS)}")

        for batch in iterator:
            for file, header, line in zip(*(column.to_pylist() for column in batch.columns)):
                if file != name or out is None:
                    finish()
                    name, part, files = file, f"{staged}/open/{uuid.uuid4().hex}", files + 1
                    out = store.open_output_stream(part)
                    if header is not None:
                        out.write(f"{header}\n".encode())
                if line is not None:
                    out.write(f"{line}\n".encode())
        finish()
        return FilesWritten(files)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, staged = open_store(self.staged)
        store.create_dir(f"{staged}/named")
        store.create_dir(open_store(self.path)[1].rpartition("/")[0])
        store.move(f"{staged}/named", open_store(self.path)[1])
        self._clear()

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        self._clear()

    def _clear(self) -> None:
        """Remove the folder that this writer made for its open files."""
        store, staged = open_store(self.staged)
        if store.get_file_info(staged).type != fs.FileType.NotFound:
            store.delete_dir(staged)


class NamedFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "named_files"

    def writer(self, schema, overwrite: bool) -> NamedFilesWriter:
        return NamedFilesWriter(self.options["path"])


def write_named_files(lines: DataFrame, path: str) -> None:
    """Write each `line` into the `file` that its row names, in the `order` of its rows, as a
    new folder at `path`. `header` opens the file. A null header or line adds nothing, so one
    row of nulls stands for an empty file.

    Rows of one file are sorted by Spark and streamed by one task, whatever their number.
    The store needs to be one that pyarrow opens and that renames folders.
    """
    # Tasks get the classes themselves and need not have this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    lines.sparkSession.dataSource.register(NamedFiles)
    laid = lines.repartition("file").sortWithinPartitions("file", "order").select("file", "header", "line")
    laid.write.format("named_files").mode("append").option("path", path).save()
