"""Batches of texts in Python workers: how large they are, and what memory they leave behind."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

_OPTION = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: A batch exists in the JVM and in the worker, and both keep the memory of their largest one.
_TEXTS = 2000


def use_short_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers ``_TEXTS`` at a time, unless the session has a limit of its own.

    Spark's usual 10,000 rows suit numbers; as many texts take tens of megabytes, several times over in each task.
    """
    if _OPTION not in spark.conf.getAll:
        spark.conf.set(_OPTION, _TEXTS)


def returning_memory[Batch: (pa.RecordBatch, pa.Array)](batches: Iterator[Batch]) -> Iterator[Batch]:
    """The same batches; after each one, memory that Arrow, numpy and Python no longer use goes back to the system.

    Otherwise a worker, which Spark uses again for later jobs, keeps the memory of its largest batch.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
