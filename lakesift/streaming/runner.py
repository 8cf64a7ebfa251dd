"""Shared sources and query start-up helpers for the streaming jobs."""

import contextlib
import dataclasses
import logging
import threading
import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from lakesift.functions.sql import literal, matches
from lakesift.sources import text
from lakesift.sources.fileset import FILE_NAME
from lakesift.sources.folder import FolderFiles
from lakesift.sources.listing import list_tree
from lakesift.storage import locations
from lakesift.storage.parquet import read_parquet
from lakesift.storage.workspace import short_lived_scratch, estimate_task_count

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FILE_LISTING_SCHEMA = "key string, size_bytes bigint, modified_ms bigint"
_GLOB_METACHARACTERS = r"\\\{\}\[\]\*\?"
_MAX_PLAIN_NAME_LENGTH = 128
# Both match file names without glob metacharacters. Globs lack quantifiers, so each optional character is spelled out.
_PLAIN_NAME_REGEX = (
    rf"(?:^|/)[^/{_GLOB_METACHARACTERS}]{{1,{_MAX_PLAIN_NAME_LENGTH}}}\z"
)
_PLAIN_NAME_GLOB = (
    f"{{,[!{_GLOB_METACHARACTERS}]" * _MAX_PLAIN_NAME_LENGTH
    + "}" * _MAX_PLAIN_NAME_LENGTH
)
# State is never evicted, so use RocksDB to keep it off the JVM heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, str], None]


@dataclasses.dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings. Without an ``interval``, the stream processes the available data and stops.

    Spark re-lists every file in a batch for each file with a bracket in its folder path, so keep batch sizes moderate.
    A running stream rescans for files that Spark cannot discover every ``rescan_seconds``.
    """

    files_per_batch: int = 2000
    interval: str | None = None
    rescan_seconds: float = 60


class WatchedFolder:
    """A streaming source for new files in a directory tree. Files must be fully written when they appear.

    Spark's file source skips or misreads some names, such as those that start with ``_`` or ``.``. A separate
    listing queues these files under ``state_dir``, so a stream sees the same files as a batch job. Names that look
    like glob patterns are queued too, because each one would make Spark re-list every file in the batch.

    Only files with ``name_fragment`` in their name are watched, so other files do not count toward the batch size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        subfolder: str,
        state_dir: str,
        trigger: TriggerConfig,
        name_fragment: str = "",
    ):
        self.root = locations.qualify_location(spark, root)
        self._spark = spark
        self._subfolder = subfolder
        self._state = state_dir
        self._pace = trigger
        self._queue = locations.join_path(
            locations.qualify_location(spark, state_dir), "hidden_files"
        )
        self._is_queued = text.is_unsupported_by_spark(self.root)
        self._name_filter = {}
        self._is_watched = f"contains({FILE_NAME}, {literal(name_fragment)})"
        # A stream that started with a hidden-files-only queue must keep using it, or some files would be read twice.
        if not locations.exists(self._queue):
            self._queue = locations.join_path(
                locations.qualify_location(spark, state_dir), "queued_files"
            )
            self._is_queued = (
                f"({self._is_queued} OR NOT {matches('key', _PLAIN_NAME_REGEX)})"
            )
            glob_suffix = (
                name_fragment
                and locations.escape_glob(name_fragment) + _PLAIN_NAME_GLOB
            )
            self._name_filter = {"pathGlobFilter": _PLAIN_NAME_GLOB + glob_suffix}

    def files(self) -> FolderFiles:
        """Return a stream of file metadata. Each batch reads the content it needs."""
        columns = (
            "length AS size_bytes",
            "unix_millis(modificationTime) AS modified_ms",
        )
        queued_files = self._queued()
        return queued_files.with_files(
            queued_files.files.union(
                self._visible("binaryFile", _BINARY_FILE_SCHEMA, *columns)
            )
        )

    def lines(self, key_condition: str) -> DataFrame:
        """Return a stream of ``key`` and ``line`` rows for the files whose key satisfies ``key_condition``."""
        visible_df = self._visible(
            "text", "value string", f"{text.STRIP_TRAILING_CR} AS line"
        ).where(key_condition)
        return (
            self._queued()
            .where(key_condition)
            .fetched_lines("key")
            .select("key", "line")
            .union(visible_df)
        )

    def start(self, stream_df: DataFrame, handle_batch: BatchHandler) -> StreamingQuery:
        """:func:`start` a stream over this folder and refresh its file queue while the query is active."""
        self._fill_queue()
        query = start(stream_df, self._state, handle_batch, self._pace)
        if self._pace.interval:
            threading.Thread(
                target=self._keep_filling, args=[query], daemon=True
            ).start()
        return query

    def _visible(self, source: str, schema: str, *columns: str) -> DataFrame:
        folder = locations.join_path(self.root, self._subfolder)
        options = text.NO_CHECKSUM_OPTIONS | {"lineSep": "\n"} | self._name_filter
        session = text.create_scan_session(self._spark, self.root)
        stream_df = _read_stream(session, source, folder, schema, self._pace, **options)
        return stream_df.selectExpr(
            f"{text.scanned_key_expr(self.root)} AS key", *columns
        ).where(f"NOT {self._is_queued}")

    def _queued(self) -> FolderFiles:
        queued_df = _read_stream(
            self._spark, "parquet", self._queue, _FILE_LISTING_SCHEMA, self._pace
        )
        return FolderFiles(
            queued_df,
            self.root,
            estimate_task_count(self._spark, self._pace.files_per_batch),
        )

    def _fill_queue(self) -> None:
        with short_lived_scratch(self._spark):
            listing_df = list_tree(self._spark, self.root, self._subfolder).files
            candidates_df = listing_df.where(
                f"{self._is_queued} AND {self._is_watched}"
            )
            new_files_df = candidates_df.join(
                read_parquet(self._spark, _FILE_LISTING_SCHEMA, self._queue),
                "key",
                "left_anti",
            )
            if not new_files_df.where("size_bytes > 0").isEmpty():
                new_files_df.write.mode("append").parquet(self._queue)

    def _keep_filling(self, query: StreamingQuery) -> None:
        time.sleep(self._pace.rescan_seconds)
        while query.isActive:
            try:
                self._fill_queue()
            except Exception:
                log.exception("could not list %s; trying again later", self.root)
            time.sleep(self._pace.rescan_seconds)


def read_feed_stream(
    spark: SparkSession, folder: str, schema: StructType, trigger: TriggerConfig
) -> DataFrame:
    """Read the Parquet files that arrive in a folder as a stream."""
    return _read_stream(
        spark, "parquet", locations.qualify_location(spark, folder), schema, trigger
    )


def start(
    stream_df: DataFrame,
    state_dir: str,
    handle_batch: BatchHandler,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Call ``handle_batch`` with each micro-batch and its name. A replayed batch has the same name and rows."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(stream_df.sparkSession):
            handle_batch(batch_df, f"batch-{batch_id:012d}")

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", locations.join_path(state_dir, "checkpoint"))
        .trigger(**trigger_options)
        .start()
    )


@contextlib.contextmanager
def large_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store settings, for a stream started within the block."""
    defaults = _STATE_STORE_DEFAULTS | {
        "spark.sql.shuffle.partitions": estimate_task_count(spark)
    }
    unset_keys = defaults.keys() - spark.conf.getAll.keys()
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _read_stream(
    session: SparkSession,
    source: str,
    folder: str,
    schema: StructType | str,
    trigger: TriggerConfig,
    **options: str,
) -> DataFrame:
    """Stream a folder with no effective file age limit, because files moved into it keep their modification time."""
    locations.create_folder(folder)
    reader = session.readStream.format(source).schema(schema).options(**options)
    reader = reader.options(
        maxFilesPerTrigger=trigger.files_per_batch,
        recursiveFileLookup=True,
        maxFileAge="36500d",
    )
    return reader.load(locations.escape_glob(folder))
