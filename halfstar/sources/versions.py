"""Versioned outputs that can be replaced atomically while they are being read."""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources import folders

log = logging.getLogger(__name__)

_VERSION_NAME = re.compile(r"v[0-9]{8}")
_PROMOTION_NAME = re.compile(r"[0-9]{8}-(v[0-9]{8})")
_COMMIT_MARKER = "_COMMITTED"


class VersionedFolder:
    """Numbered versions under one path. Supports a single writer at a time.

    A version is visible only once its commit marker exists, and nothing is overwritten, so a failed
    write leaves the previous version current. Cleaning up old versions is left to the owner.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _started(self) -> list[str]:
        return list(
            filter(
                _VERSION_NAME.fullmatch, folders.list_directory(self.spark, self.path)
            )
        )

    def committed(self) -> list[str]:
        """Return the paths of all committed versions, oldest first."""
        paths = [f"{self.path}/{name}" for name in self._started()]
        return [
            path
            for path in paths
            if folders.exists(self.spark, f"{path}/{_COMMIT_MARKER}")
        ]

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.committed()
        if not versions:
            raise FileNotFoundError(f"No finished version in {self.path}")
        return versions[-1]

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield the path of a new version, and commit it if the block exits without an error."""
        next_version = max((int(name[1:]) for name in self._started()), default=0) + 1
        path = f"{self.path}/v{next_version:08d}"
        yield path
        folders.write_note(self.spark, f"{path}/{_COMMIT_MARKER}")
        log.info("Finished %s", path)


class ServedFolder(VersionedFolder):
    """A versioned folder that serves a *live* version, which is not necessarily the latest.

    Each promotion is an empty, numbered marker file that names its version. Creating it is atomic,
    so a live version is available throughout the switch. Promote an earlier version to roll back.
    """

    def promotions(self) -> list[str]:
        """Return the paths of all promoted versions, in promotion order."""
        names = folders.list_directory(self.spark, f"{self.path}/_live")
        matches = filter(None, map(_PROMOTION_NAME.fullmatch, names))
        return [f"{self.path}/{match[1]}" for match in matches]

    def live(self) -> str:
        """Return the path of the most recently promoted version."""
        versions = self.promotions()
        if not versions:
            raise FileNotFoundError(f"No live version in {self.path}")
        return versions[-1]

    def promote(self, version_path: str) -> None:
        """Make the committed version at ``version_path`` the live version."""
        if version_path not in self.committed():
            raise FileNotFoundError(
                f"{version_path} is no finished version of {self.path}"
            )
        marker_name = (
            f"{len(self.promotions()) + 1:08d}-{version_path.rpartition('/')[2]}"
        )
        folders.write_note(self.spark, f"{self.path}/_live/{marker_name}")
        log.info("Promoted %s", version_path)

    @contextmanager
    def new_live_version(self) -> Iterator[str]:
        """Like :meth:`new_version`, but also promote the version once it is committed."""
        with self.new_version() as path:
            yield path
        self.promote(path)


class VersionedTable(VersionedFolder):
    """A versioned folder in which each version is one Parquet table."""

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self.spark.read.parquet(self.latest())

    def write(self, df: DataFrame) -> None:
        """Write ``df`` as the next version. It may be derived from the current version."""
        with self.new_version() as path:
            df.write.parquet(path)
