"""Versioned Parquet tables with atomic multi-table commits.

Data files are immutable. Jobs write new Parquet directories, validate them, and then add a numbered manifest that lists
the directories of every table. Readers use the latest manifest, so they never see a partial commit::

    <location>/_versions/0000000007.json
    <location>/data/<table>/<random name>/[<range of ids>/]part-*.parquet

A plain directory of `<table>.parquet` files is treated as a store at version 0.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    fits_broadcast,
    null_safe_join,
    split_by_bloom_filter,
)
from tillhouse.paths import SharedPath
from tillhouse.schemas import (
    ENFORCED_FOREIGN_KEYS,
    INCREMENT_AGGREGATIONS,
    OPERATIONAL,
    REQUIRED_TABLES,
    SCHEMAS,
    conform_to_schema,
    id_columns,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.constraints import (
    ConstraintViolationError,
    Rules,
    validate_constraints,
    validate_and_get_id_bounds,
    max_id_aggregates,
)
from tillhouse.sources.footers import read_row_groups
from tillhouse.sources.layout import (
    find_paths_to_compact,
    should_write_without_shuffle,
    find_affected_paths,
    write_partitions,
)
from tillhouse.workspace import new_persistent_path


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with `rows`."""

    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append `rows` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Merge:
    """Upsert `rows` into the table, matching on `keys`.

    `rows` is evaluated again to get its keys, so it should be pinned or cheap to compute. `changed` can optionally
    supply just the keys that already exist in the table.
    """

    rows: DataFrame
    keys: Sequence[str] = ("id",)
    changed: DataFrame | None = None


Change = Replace | Append | Merge
Changes = dict[str, Change]


class ConcurrentCommitError(RuntimeError):
    """Another job changed a table that this one read or wrote. Nothing was published; reopen the store and rerun."""


class MissingTableError(FileNotFoundError):
    """A required business or input table is missing. Treating it as empty would silently produce wrong results."""


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version: each table's `paths` and max ids (`highest`, if known) and each stream's `progress`."""

    paths: dict[str, list[str]]
    progress: dict[str, int] = field(default_factory=dict)
    highest: dict[str, dict[str, int] | None] = field(default_factory=dict)
    checked: bool = False


@dataclass(frozen=True)
class _StagedChange:
    change: Change
    paths: list[str]
    highest: dict[str, int] | None


class Store(Mapping[str, DataFrame]):
    """A snapshot of the tables at a location, as of one version.

    Business and input tables must exist to be read; auxiliary tables read as empty until they are first written.
    Commits with duplicate ids are always rejected. A `checked` store also enforces the declared unique key, foreign
    key and allowed-value constraints.
    """

    def __init__(
        self, spark: SparkSession, location: str, version: int, manifest: Manifest
    ):
        self.spark = spark
        self.location = str(SharedPath(spark, location))
        self.version = version
        self.progress = manifest.progress
        self._manifest = manifest
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        location: str,
        version: int | None = None,
        *,
        create: bool = False,
    ) -> "Store":
        """Open `version`, by default the latest. A location without tables is an error unless `create` is set."""
        location = str(location)
        version = _latest_version(spark, location) if version is None else version
        if version:
            manifest_data = json.loads(
                _manifest_path(spark, location, version).read_text()
            )
            return cls(spark, location, version, Manifest(**manifest_data))
        table_paths = {
            name: [f"{name}.parquet"]
            for name in SharedPath(spark, location).stems(".parquet")
            if name in SCHEMAS
        }
        if not table_paths and not create:
            raise FileNotFoundError(f"no tables at {location}")
        return cls(spark, location, 0, Manifest(table_paths))

    @classmethod
    def create_checked(
        cls, spark: SparkSession, location: str | None = None
    ) -> "Store":
        """Create a store with empty operational tables that enforces the declared constraints on every commit."""
        return cls._create(
            spark,
            location,
            Manifest({table: [] for table in OPERATIONAL}, checked=True),
        )

    def branch(self, location: str | None = None) -> "Store":
        """Create a shallow clone that references this store's files, by default in the shared working directory."""
        paths = {table: self.paths(table) for table in self}
        return self._create(self.spark, location, replace(self._manifest, paths=paths))

    def __getitem__(self, table: str) -> DataFrame:
        if table in REQUIRED_TABLES and table not in self:
            raise MissingTableError(f"no table {table} at {self.location}")
        if table not in self._frames:
            self._frames[table] = _aggregate_increments(
                self._read(table, self.paths(table)), table
            )
        return self._frames[table]

    def __contains__(self, table: object) -> bool:
        return table in self._manifest.paths

    def __iter__(self) -> Iterator[str]:
        return iter(self._manifest.paths)

    def __len__(self) -> int:
        return len(self._manifest.paths)

    def paths(self, table: str) -> list[str]:
        """Return the files and directories that make up `table` in this version."""
        return [
            path if ":/" in path else f"{self.location}/{path}"
            for path in self._manifest.paths.get(table, [])
        ]

    def highest(self, table: str, column: str) -> int:
        """Return the maximum of an id column, at least 0. Computed once per table, then maintained by commits."""
        df = self[table]
        if self._manifest.highest.get(table) is None:
            self._manifest.highest[table] = _find_max_ids(df, table)
        return self._manifest.highest[table][column]

    def create_missing_tables(self) -> "Store":
        """Create any missing operational tables as empty tables with their declared schemas."""
        missing = {
            name: Replace(self._read(name, []))
            for name in OPERATIONAL
            if name not in self
        }
        return self.commit(missing) if missing else self

    def commit(
        self, changes: Mapping[str, Change], progress: Mapping[str, int] | None = None
    ) -> "Store":
        """Write all `changes`, then atomically publish them and the streams' `progress` as the next version."""
        return self._publish(self._stage(changes), progress)

    def commit_parts(
        self, parts: Iterable[Callable[[], Changes]]
    ) -> tuple["Store", dict[str, DataFrame]]:
        """Compute and stage `parts` concurrently, then commit them together. Use when they trigger Spark jobs.

        Returns the next version and the rows of each table's change.
        """

        def stage_part(part: Callable[[], Changes]) -> dict[str, _StagedChange]:
            return self._stage(part())

        staged: dict[str, _StagedChange] = {}
        for staged_part in run_concurrently(
            self.spark, {part: partial(stage_part, part) for part in parts}
        ).values():
            if duplicate_tables := staged_part.keys() & staged.keys():
                raise ValueError(
                    f"several parts of one commit change {', '.join(sorted(duplicate_tables))}"
                )
            staged |= staged_part
        return self._publish(staged), {
            table: entry.change.rows for table, entry in staged.items()
        }

    def commit_without(
        self,
        error: ConstraintViolationError,
        excluded_ids: Mapping[str, DataFrame],
        extra_changes: Changes,
    ) -> "Store":
        """Retry a rejected commit of `Replace` changes, dropping `excluded_ids` and applying `extra_changes`.

        Staged files are reused, and only tables with excluded rows are rewritten. Deleting rows can only violate
        foreign keys that reference them, so only those and the previously failed constraints are revalidated.
        """
        prior_staged = error.written
        if extra_changes.keys() & OPERATIONAL or not all(
            isinstance(entry.change, Replace) for entry in prior_staged.values()
        ):
            raise ValueError(
                "rows can only be left out of replaced tables, with no other change to operational ones"
            )
        candidate = self._with(prior_staged, {})
        changes = extra_changes | {
            table: Replace(candidate[table].join(ids_df, "id", "left_anti"))
            for table, ids_df in excluded_ids.items()
        }
        paths = run_concurrently(
            self.spark,
            {table: partial(self._write, table, changes[table]) for table in changes},
        )
        # The excluded rows may have held the max ids, so leave those to be recomputed lazily.
        staged = prior_staged | {
            table: _StagedChange(change, paths[table], None)
            for table, change in changes.items()
        }
        affected_foreign_keys = {
            key for key in ENFORCED_FOREIGN_KEYS if key.parent in excluded_ids
        }
        return self._publish(staged, passed=set(error.passed) - affected_foreign_keys)

    @classmethod
    def _create(
        cls, spark: SparkSession, location: str | None, manifest: Manifest
    ) -> "Store":
        target = cls.open(
            spark, location or new_persistent_path(spark, "store"), create=True
        )
        if target.version or len(target):
            raise FileExistsError(f"{location} already holds tables")
        return cls(spark, target.location, 1, manifest)._made_visible()

    def _stage(self, changes: Mapping[str, Change]) -> dict[str, _StagedChange]:
        """Write the data files without publishing them, validating the changed rows' ids concurrently."""
        writes = {
            ("paths", table): partial(self._write, table, change)
            for table, change in changes.items()
        }
        checks = {
            ("ids", table): partial(self._check_ids, table, change)
            for table, change in changes.items()
        }
        results = run_concurrently(self.spark, writes | checks)
        return {
            table: _StagedChange(change, results["paths", table], results["ids", table])
            for table, change in changes.items()
        }

    def _publish(
        self,
        staged: dict[str, _StagedChange],
        progress: Mapping[str, int] | None = None,
        passed: Rules = (),
    ) -> "Store":
        """Publish the manifest with optimistic concurrency, rebasing onto concurrent commits to unrelated tables."""
        base, progress = self, dict(progress or {})
        while True:
            candidate = base._with(staged, progress)
            if candidate._manifest.checked:
                replaced_tables = [
                    table
                    for table, entry in staged.items()
                    if isinstance(entry.change, Replace)
                ]
                changed_rows = {
                    table: (
                        candidate[table]
                        if table in replaced_tables
                        else staged[table].change.rows
                    )
                    for table in staged
                }
                try:
                    validate_constraints(
                        candidate,
                        changed_rows,
                        replaced_tables,
                        passed if base is self else (),
                    )
                except ConstraintViolationError as error:
                    error.written = staged
                    raise
            with suppress(FileExistsError):
                return candidate._made_visible()
            base = Store.open(self.spark, self.location)
            conflicts = [
                table
                for table in {*self._frames, *staged}
                if base.paths(table) != self.paths(table)
            ]
            conflicts += [
                job
                for job in progress
                if base.progress.get(job) != self.progress.get(job)
            ]
            if conflicts:
                raise ConcurrentCommitError(
                    f"{', '.join(sorted(conflicts))} changed since version {self.version}"
                )

    def _with(
        self, staged: dict[str, _StagedChange], progress: dict[str, int]
    ) -> "Store":
        manifest = replace(
            self._manifest,
            paths=self._manifest.paths
            | {table: entry.paths for table, entry in staged.items()},
            progress=self.progress | progress,
            highest=self._manifest.highest
            | {table: entry.highest for table, entry in staged.items()},
        )
        return Store(self.spark, self.location, self.version + 1, manifest)

    def _made_visible(self) -> "Store":
        manifest_json = json.dumps(asdict(self._manifest), indent=1)
        _manifest_path(self.spark, self.location, self.version).create_text(
            manifest_json
        )
        return self

    def _read(self, table: str, paths: list[str]) -> DataFrame:
        schema = SCHEMAS[table]
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        return conform_to_schema(
            self.spark.range(0).selectExpr(
                *(f"NULL AS `{name}`" for name in schema.names)
            ),
            table,
        ).limit(0)

    def _check_ids(self, table: str, change: Change) -> dict[str, int] | None:
        """Validate that `change` introduces no duplicate ids and return the table's resulting max ids."""
        if table not in OPERATIONAL:
            return None
        min_id, max_ids = validate_and_get_id_bounds(
            conform_to_schema(change.rows, table), table
        )
        if isinstance(change, Replace) or not self.paths(table):
            return max_ids
        if (
            isinstance(change, Append)
            and min_id is not None
            and min_id <= self.highest(table, "id")
        ):
            validate_and_get_id_bounds(
                conform_to_schema(change.rows, table).union(
                    self[table].filter(f"id >= {min_id}")
                ),
                table,
            )
        return {
            column: max(value, self.highest(table, column))
            for column, value in max_ids.items()
        }

    def _write(self, table: str, change: Change) -> list[str]:
        """Write the new data files for one table and return its full, updated list of paths."""
        df = conform_to_schema(change.rows, table)
        existing_paths = self.paths(table)
        stale_paths = self.paths(table)
        no_shuffle_df = None
        if isinstance(change, Append):
            stale_paths = find_paths_to_compact(self.spark, existing_paths)
            df = df.unionByName(self._read(table, stale_paths)) if stale_paths else df
        elif isinstance(change, Merge):
            changed_keys_df = (
                df.select(*change.keys) if change.changed is None else change.changed
            )
            stale_paths = find_affected_paths(
                table, existing_paths, changed_keys_df, change.keys
            )
            unchanged_df, no_shuffle_df = _get_unchanged_rows(
                self._read(table, stale_paths), table, changed_keys_df, change.keys
            )
            df = df.unionByName(unchanged_df)
        new_paths = write_partitions(
            _aggregate_increments(df, table),
            table,
            f"{self.location}/data/{table}/{uuid4().hex}",
            no_shuffle_df,
        )
        removed_paths = set(stale_paths)
        return [
            path.removeprefix(f"{self.location}/")
            for path in (*existing_paths, *new_paths)
            if path not in removed_paths
        ]


def _find_max_ids(df: DataFrame, table: str) -> dict[str, int]:
    """Return the maximum of each id column from Parquet footer statistics, falling back to a table scan."""
    columns = id_columns(table)
    if (
        table in INCREMENT_AGGREGATIONS
        or (row_groups := read_row_groups(df, columns)) is None
    ):
        return df.agg(*max_id_aggregates(table)).first().asDict()
    return {
        column: max([0, *(max(group.bounds[column]) for group in row_groups)])
        for column in columns
    }


def _get_unchanged_rows(
    existing_df: DataFrame, table: str, changed_keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows a merge leaves unchanged, as (rows to repartition, rows to write without a shuffle or None)."""
    if not should_write_without_shuffle(existing_df, table):
        return null_safe_join(existing_df, changed_keys_df, keys, "left_anti"), None
    if fits_broadcast(changed_keys_df):
        return existing_df.limit(0), null_safe_join(
            existing_df, F.broadcast(changed_keys_df), keys, "left_anti"
        )
    candidates_df, unmatched_df = split_by_bloom_filter(
        existing_df, changed_keys_df, keys
    )
    return (
        null_safe_join(candidates_df, changed_keys_df, keys, "left_anti"),
        unmatched_df,
    )


def _aggregate_increments(df: DataFrame, table: str) -> DataFrame:
    """Aggregate to one row per key if `table` is stored as appended increments."""
    if table not in INCREMENT_AGGREGATIONS:
        return df
    keys = [
        column for column in df.columns if column not in INCREMENT_AGGREGATIONS[table]
    ]
    aggregations = (
        F.expr(f"{agg_expr} AS {column}")
        for column, agg_expr in INCREMENT_AGGREGATIONS[table].items()
    )
    return df.groupBy(*keys).agg(*aggregations).select(df.columns)


def _manifest_path(spark: SparkSession, location: str, version: int) -> SharedPath:
    return SharedPath(spark, f"{location}/_versions/{version:010d}.json")


def _latest_version(spark: SparkSession, location: str) -> int:
    """Find the latest version. Versions are contiguous, so a binary search avoids listing every manifest."""

    def is_missing(version: int) -> bool:
        return not _manifest_path(spark, location, version).exists()

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
