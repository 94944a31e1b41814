"""Per-task functions with setup, teardown and access to the task.

A :class:`TaskFunction` is opened once per task before its first batch, maps
Arrow batches as pandas frames, and is closed after its last batch, also when
the task fails. Spark runs a task once per partition per attempt (and per
micro-batch on streams), so ``open`` and ``close`` must be repeatable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TaskInfo:
    index: int
    name: str
    attempt: int


class TaskFunction:
    """Override ``open``, ``map`` and ``close``; the object is shipped to every task."""

    def open(self, task: TaskInfo) -> None:
        pass

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError

    def close(self) -> None:
        pass


def rich_map(df: DataFrame, fn: TaskFunction, schema: str) -> DataFrame:
    """Apply ``fn`` to every partition of ``df`` through Arrow batches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        info = TaskInfo(
            index=ctx.partitionId(),
            name=f"stage-{ctx.stageId()}-task-{ctx.partitionId()}",
            attempt=ctx.attemptNumber(),
        )
        fn.open(info)
        try:
            for batch in batches:
                yield fn.map(batch)
        finally:
            fn.close()

    return df.mapInPandas(run, schema)


class AddOne(TaskFunction):
    """Adds one to the integer column ``value``, widened to 64 bits so it cannot overflow."""

    def open(self, task: TaskInfo) -> None:
        self.task = task

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"seq": batch["seq"], "value": batch["value"].astype("int64") + 1})
