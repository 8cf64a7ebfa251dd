"""Exactly-once publishing of job output that tolerates interruption at any point.

A step writes to a staging folder hidden from readers, writes a commit record, and only then moves its files to
their targets. If interrupted before the commit, nothing is visible and the step reruns. If interrupted after it,
recovery moves the remaining files. No directory rename is needed, so this also works on object stores.
"""

import json
import logging
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from lakesift.concurrency import parallel_map
from lakesift.storage import locations

log = logging.getLogger(__name__)

Writer = Callable[[str], object]


class Journal:
    """A durable commit log for one job's steps. Requires a single writer and the same file system as its targets."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = locations.qualify_location(spark, location)

    def status(self, step: str) -> str:
        """Return ``finished``, ``staged`` (complete but not yet visible), ``failed`` or ``new``."""
        for status in ("finished", "staged", "failed"):
            if locations.exists(self._entry(status, step)):
                return status
        return "new"

    def publish(self, step: str, writers: Mapping[str, Writer]) -> bool:
        """Run a step unless it is already complete, and return whether it ran.

        ``writers`` maps each target folder to a function that writes its new files to a given staging folder.
        """
        self.recover()
        if self.status(step) == "finished":
            return False
        self._stage(step, writers)
        self._finish(step)
        return True

    def recover(self) -> None:
        """Finish a step that was interrupted while moving its files. Only the latest step can be in that state."""
        latest_path = self._entry("latest")
        if (
            locations.exists(latest_path)
            and self.status(step := locations.read_text(latest_path)) == "staged"
        ):
            self._finish(step)

    def _stage(self, step: str, writers: Mapping[str, Writer]) -> None:
        staging_folders = {
            target: self._entry("staging", uuid.uuid4().hex) for target in writers
        }
        try:
            parallel_map(
                self._spark,
                lambda target: writers[target](staging_folders[target]),
                writers,
            )
        except Exception as error:
            log.error("step %s failed; none of its output was published", step)
            locations.write_text_atomic(
                self._entry("failed", step), type(error).__name__
            )
            raise
        moves = {
            folder: locations.qualify_location(self._spark, target)
            for target, folder in staging_folders.items()
        }
        locations.write_text_atomic(self._entry("latest"), step)
        locations.write_text_atomic(self._entry("staged", step), json.dumps(moves))

    def _finish(self, step: str) -> None:
        for staging_folder, target in json.loads(
            locations.read_text(self._entry("staged", step))
        ).items():
            self._move_files(staging_folder, target)
        locations.write_text_atomic(self._entry("finished", step), "")

    def _move_files(self, staging_folder: str, target: str) -> None:
        """Move staged files to ``target`` with one rename per write task, as in Spark's own job commit."""
        filesystem, staging_path = locations.resolve_filesystem(staging_folder)
        _, target_path = locations.resolve_filesystem(target)
        filesystem.create_dir(target_path)
        names = locations.list_visible_names(staging_folder)
        parallel_map(
            self._spark,
            lambda name: filesystem.move(
                f"{staging_path}/{name}", f"{target_path}/{name}"
            ),
            names,
        )

    def _entry(self, *names: str) -> str:
        return locations.join_path(self._location, *names)
