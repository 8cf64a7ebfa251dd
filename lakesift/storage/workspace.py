"""Scratch space in the cluster's shared checkpoint folder."""

import atexit
import contextlib
import functools
import math
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lakesift.functions.sql import aliased_columns
from lakesift.storage import locations
from lakesift.storage.parquet import write_and_read_parquet

BYTES_PER_TASK = 128 << 20
_FILES_PER_TASK = 2000

_temp_folder_override: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def new_scratch_location(spark: SparkSession, purpose: str) -> str:
    """Return a unique location accessible to all executors. By default it is deleted when the application exits."""
    folder = _temp_folder_override.get() or _ensure_application_folder(
        _get_shared_folder(spark)
    )
    return locations.join_path(folder, f"{purpose}-{uuid.uuid4().hex}")


@contextlib.contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch space this thread allocated in the block. Required for each streaming micro-batch."""
    with locations.temporary_folder(
        _ensure_application_folder(_get_shared_folder(spark)), "batch-"
    ) as folder:
        token = _temp_folder_override.set(folder)
        try:
            yield
        finally:
            _temp_folder_override.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to the shared folder and read it back.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics,
    so the result is broadcast only if it really is small.
    """
    return write_and_read_parquet(df, new_scratch_location(df.sparkSession, "table"))


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute aggregate metrics over it in the same pass."""
    observation = Observation()
    return (
        materialize(df.observe(observation, *aliased_columns(**aggregates))),
        observation.get,
    )


def estimate_task_count(
    spark: SparkSession, file_count: int = 0, byte_count: int = 0
) -> int:
    """Return a task count that fully uses the cluster and bounds the files and bytes per task."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(file_count / _FILES_PER_TASK),
        math.ceil(byte_count / BYTES_PER_TASK),
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few rows held on the driver, such as one report row per job."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return locations.qualify_location(spark, checkpoint_dir)
    if spark.sparkContext.master.startswith("local"):
        return "file://" + tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


@functools.cache
def _ensure_application_folder(shared_folder: str) -> str:
    """Return this application's scratch subfolder, which is created on first use and deleted at exit."""
    exit_stack = contextlib.ExitStack()
    atexit.register(exit_stack.close)
    return exit_stack.enter_context(
        locations.temporary_folder(shared_folder, "lakesift-")
    )
