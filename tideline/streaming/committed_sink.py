"""A stream sink for user writers whose output appears batch by batch, all at once.

Spark runs the writer in the tasks of each micro-batch and gathers what each task
reports. If all succeeded, the writer's ``commit`` makes the batch visible; if one
failed for good, ``abort`` cleans up. A batch may be committed again after a
restart, so ``commit`` must tell a batch that it knows by its number.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, WriterCommitMessage
from pyspark.sql.streaming import DataStreamWriter


class CommittingWriter:
    """What a user writes. One copy per task opens, writes lines and closes; another, on the driver, commits."""

    def open(self) -> None:
        """Before a task's first line."""

    def write(self, line: str | None) -> None:
        raise NotImplementedError

    def close(self, error: BaseException | None) -> object:
        """After the last line, or after a failure. What it returns goes to ``commit`` or ``abort``; it must be picklable."""

    def commit(self, batch: int, reports: list) -> None:
        """Make visible what the tasks of a batch wrote, unless this batch has been committed before."""
        raise NotImplementedError

    def abort(self, batch: int, reports: list) -> None:
        """Clean up after a failed batch; ``reports`` has those of the tasks that succeeded."""


@dataclass
class _Report(WriterCommitMessage):
    given: object


class _Writer(DataSourceStreamWriter):
    def __init__(self, writer: CommittingWriter):
        self.writer = writer

    def write(self, iterator: Iterator) -> _Report:
        self.writer.open()
        try:
            for row in iterator:
                self.writer.write(row[0])
        except BaseException as error:
            self.writer.close(error)
            raise
        return _Report(self.writer.close(None))

    def commit(self, messages: list, batchId: int) -> None:
        self.writer.commit(batchId, [m.given for m in messages if m is not None])

    def abort(self, messages: list, batchId: int) -> None:
        self.writer.abort(batchId, [m.given for m in messages if m is not None])


def committed_sink(df: DataFrame, writer: CommittingWriter, checkpoint: str, column: str = "line") -> DataStreamWriter:
    """Hand each value of ``column`` to ``writer``; see :class:`CommittingWriter`."""
    name = f"committed_{uuid.uuid4().hex}"

    class Sink(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def streamWriter(self, schema, overwrite) -> DataSourceStreamWriter:
            return _Writer(writer)

    df.sparkSession.dataSource.register(Sink)
    return df.select(column).writeStream.format(name).option("checkpointLocation", checkpoint)


class JsonLinesStore(CommittingWriter):
    """Keeps the lines it receives in files under ``folder``, a path or URI that all executors reach.

    A task writes a file of its own. Committing a batch creates a list of its files
    in one step, and readers take only files that a list names.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def _root(self):
        from pyarrow import fs

        if "://" in self.folder or self.folder.startswith("file:"):
            return fs.FileSystem.from_uri(self.folder)
        return fs.LocalFileSystem(), self.folder

    def open(self) -> None:
        self.fs, root = self._root()
        self.fs.create_dir(f"{root}/lines", recursive=True)
        self.name, self.count = f"{uuid.uuid4().hex}.jsonl", 0
        self.path = f"{root}/lines/{self.name}"
        self.out = self.fs.open_output_stream(self.path)

    def write(self, line: str | None) -> None:
        self.out.write((json.dumps({"line": line}) + "\n").encode())
        self.count += 1

    def close(self, error: BaseException | None) -> object:
        self.out.close()
        if error is not None or not self.count:
            self.fs.delete_file(self.path)
            return None
        return self.name

    def commit(self, batch: int, reports: list) -> None:
        from pyarrow import fs

        files, root = self._root()
        files.create_dir(f"{root}/batches", recursive=True)
        final = f"{root}/batches/{batch}.json"
        names = [r for r in reports if r]
        if files.get_file_info(final).type != fs.FileType.NotFound:
            known = json.loads(files.open_input_stream(final).read())
            self.abort(batch, [n for n in names if n not in known])
            return
        draft = f"{root}/batches/.{uuid.uuid4().hex}"
        with files.open_output_stream(draft) as out:
            out.write(json.dumps(names).encode())
        files.move(draft, final)

    def abort(self, batch: int, reports: list) -> None:
        files, root = self._root()
        for name in filter(None, reports):
            files.delete_file(f"{root}/lines/{name}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The lines of all committed batches."""
        from pyarrow import fs

        files, root = self._root()
        found = files.get_file_info(fs.FileSelector(f"{root}/batches", allow_not_found=True))
        names = [n for f in found if f.base_name.endswith(".json") and not f.base_name.startswith(".") for n in json.loads(files.open_input_stream(f.path).read())]
        if not names:
            return spark.createDataFrame([], "line STRING")
        return spark.read.schema("line STRING").json([f"{self.folder}/lines/{n}" for n in names])
