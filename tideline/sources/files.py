"""Text files as lines, batch or as a stream that ends when the files are read.

Lines are split at line feeds only, so a carriage return inside a line is kept;
one carriage return before the line feed belongs to the line ending and is
removed, as for CRLF files.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.text import strip_one_cr


def _lines(df: DataFrame, with_file: bool) -> DataFrame:
    cols = [strip_one_cr(F.col("value")).alias("value")]
    if with_file:
        cols.append(F.col("_metadata.file_path").alias("file_path"))
    return df.select(*cols)


def read_text(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """Every line of every text file under ``path`` (searched recursively)."""
    df = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
    )
    return _lines(df, with_file)


def stream_text(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    with_file: bool = False,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Text files landing under ``path`` read as a stream of lines.

    A micro-batch may be limited by files or by bytes, not both. Where files are
    many and small, a limit in bytes keeps micro-batches few.

    Run the query with ``trigger(availableNow=True)`` for a stream that ends
    once the files present at start are read, or with a processing-time
    trigger for an unbounded landing folder.
    """
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return _lines(reader.text(path), with_file)


def _file_writer(folder: str):
    """Write the lines of a partition, sorted by file, to one file each in a folder of the partition's own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        if "://" in folder or folder.startswith("file:"):
            files, root = fs.FileSystem.from_uri(folder)
        else:
            files, root = fs.LocalFileSystem(), folder
        task = TaskContext.get()
        own = f"{root}/part-{task.partitionId():05d}"
        # Readers do not see a file until it is whole; a retried task replaces those it wrote before.
        hidden = f"{own}/.{task.taskAttemptId()}.tmp"
        current, out, written = None, None, 0

        def close() -> None:
            if out is not None:
                out.close()
                files.move(hidden, f"{own}/name={quote(current or '', safe='')}")

        for batch in batches:
            values = batch.column(1).to_pylist()
            runs = pc.run_end_encode(batch.column(0))
            start = 0
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if out is None or name != current:
                    close()
                    files.create_dir(own, recursive=True)
                    current, out, written = name, files.open_output_stream(hidden), written + 1
                out.write(b"".join([(value or b"") + b"\n" for value in values[start:end]]))
                start = end
        close()
        yield pa.RecordBatch.from_pydict({"files": pa.array([written], pa.int64())})

    return run


def write_text_files(lines: DataFrame, folder: str, name: str, order: str, value: str = "value") -> None:
    """Write one text file for each value of ``name`` under ``folder``, its lines sorted by ``order``.

    Files stand together in one folder for each task, not in one folder each,
    so that hundreds of thousands of them are written and listed quickly.
    """
    (
        lines.repartition(name)
        .sortWithinPartitions(name, order)
        .select(F.col(name), F.col(value).cast("binary"))
        .mapInArrow(_file_writer(folder), "files long")
        .write.format("noop").mode("overwrite").save()
    )
