"""A merge-on-read Parquet table that supports upserts without a full rewrite."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillworks.errors import InputError
from tillworks.operators.joins import MAX_BROADCAST_KEYS, with_key_match_flag
from tillworks.sources import files

_COMMIT_MARKER = "_committed.json"
_VERSION_COLUMN = "_version"
_MATCHES_COLUMN = "_matches"


@dataclass(frozen=True)
class KeyedTable:
    """A table of versioned directories, where each key's rows come from its latest version.

    An upsert writes only the changed rows and then commits them with a marker file, so a run that
    fails midway leaves the table unchanged. The table is compacted into a snapshot after
    ``max_change_sets`` upserts, or once the changes are too large to broadcast on read.

    Directories superseded by the latest snapshot are retained for in-flight readers. Older ones are
    deleted if this instance wrote them; those from previous runs are never deleted, only listed by
    ``expired_folders``.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    max_change_sets: int = 16
    max_changed_rows: int = MAX_BROADCAST_KEYS
    _written: set[str] = field(default_factory=set, init=False, repr=False)

    def exists(self) -> bool:
        return bool(self._live_folders())

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Replace all stored rows for each key in ``changes``. Keys must not be null.

        Streaming callers pass the batch ID as ``version`` to make replayed batches idempotent.
        """
        live_dirs = self._live_folders()
        if version is None:
            version = _parse_version(live_dirs[-1]) + 1 if live_dirs else 0
        self._commit(changes, version, "changes")
        if (
            len(live_dirs) >= self.max_change_sets
            or self._changed_rows() > self.max_changed_rows
        ):
            self.compact()

    def compact(self) -> None:
        """Rewrite the current rows as a single snapshot so that reads need no merge."""
        live_dirs = self._live_folders()
        if len(live_dirs) > 1:
            self._commit(self.read(), _parse_version(live_dirs[-1]), "snapshot")
        for directory in self._written.intersection(self.expired_folders()):
            files.remove_directory(self.spark, directory)

    def expired_folders(self) -> list[str]:
        """Return the directories older than the second-latest snapshot, which no reader needs."""
        committed_dirs, snapshot_indexes = self._committed_folders()
        return (
            committed_dirs[: snapshot_indexes[-2]] if len(snapshot_indexes) > 1 else []
        )

    def read(self) -> DataFrame:
        live_dirs = self._live_folders()
        if not live_dirs:
            raise InputError(f"nothing has been stored in {self.path} yet")
        df = self.spark.read.parquet(live_dirs[0])
        key_cols = list(self.key)
        if len(live_dirs) > 1:
            changes = self.spark.read.schema(df.schema).parquet(*live_dirs[1:])
            latest_versions = changes.groupBy(key_cols).agg(
                F.max(_VERSION_COLUMN).alias(_VERSION_COLUMN)
            )
            if len(live_dirs) > 2:
                changes = (
                    with_key_match_flag(changes, latest_versions, _MATCHES_COLUMN)
                    .where(_MATCHES_COLUMN)
                    .drop(_MATCHES_COLUMN)
                )
            flagged_df = with_key_match_flag(
                df, latest_versions.select(key_cols), _MATCHES_COLUMN
            )
            df = (
                flagged_df.where(~F.col(_MATCHES_COLUMN))
                .drop(_MATCHES_COLUMN)
                .union(changes)
            )
        return df.drop(_VERSION_COLUMN)

    def _commit(self, df: DataFrame, version: int, commit_type: str) -> None:
        version_dir = f"{self.path}/{version:012d}-{commit_type}"
        if files.exists(self.spark, f"{version_dir}/{_COMMIT_MARKER}"):
            # A replayed batch must still be evaluated, or the streaming state would miss its updates.
            df.write.format("noop").mode("append").save()
            return
        observation = Observation()
        versioned_df = df.withColumn(_VERSION_COLUMN, F.lit(version).cast("bigint"))
        versioned_df.observe(observation, F.count("*").alias("rows")).write.parquet(
            version_dir, "overwrite"
        )
        files.write_json(
            self.spark,
            f"{version_dir}/{_COMMIT_MARKER}",
            {"version": version, **observation.get},
        )
        self._written.add(files.qualify_path(self.spark, version_dir))

    def _changed_rows(self) -> int:
        markers = (
            f"{directory}/{_COMMIT_MARKER}" for directory in self._live_folders()[1:]
        )
        return sum(
            files.read_json(self.spark, marker).get("rows", 0) for marker in markers
        )

    def _committed_folders(self) -> tuple[list[str], list[int]]:
        """Return the committed directories, oldest first, and the indexes of the snapshots."""
        markers = files.glob(self.spark, self.path, f"*/{_COMMIT_MARKER}")
        committed_dirs = [
            marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers
        ]
        return committed_dirs, [
            i
            for i, directory in enumerate(committed_dirs)
            if directory.endswith("snapshot")
        ]

    def _live_folders(self) -> list[str]:
        committed_dirs, snapshot_indexes = self._committed_folders()
        return committed_dirs[max(snapshot_indexes, default=0) :]


def _parse_version(version_dir: str) -> int:
    return int(version_dir.rpartition("/")[2].partition("-")[0])
