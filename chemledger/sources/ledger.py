"""A directory of tables with atomic multi-table commits.

Jobs must be safe to interrupt at any point. Each job writes a table's new files to a new directory
``TABLE/commit_id=ID``, then publishes a manifest ``_commits/VERSION.json`` listing the live files.
Reading a table is a plain scan of those files, which are never overwritten or deleted.

Write cost is proportional to the size of the change. New rows go to new files. Existing files are
searched by key column only, and are fully read and rewritten only if they contain a row to remove
(copy-on-write).

A ledger supports one writer at a time. A concurrent writer fails at commit and can be rerun.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from chemledger.scaling.joins import is_broadcastable, matching, splittable
from chemledger.schemas import CALCULATIONS, Table, with_id_type
from chemledger.session import configure, create_empty_df, materialize
from chemledger.sources import key_ranges
from chemledger.sources.filesystem import FileSystem, literal_path, uri_to_path
from chemledger.sources.key_ranges import Part

log = logging.getLogger(__name__)

_MAX_PARALLEL_STEPS = 16
_ORIGIN_COLUMN = "copied_from"


class ConcurrentCommitError(RuntimeError):
    """Another job committed to the ledger after this one opened it."""


@dataclass(frozen=True)
class _TableState:
    """A table's data locations: adopted Parquet paths with no stats yet, and tracked parts."""

    table: Table
    adopted: tuple[str, ...] = ()
    parts: tuple[Part, ...] = ()

    @classmethod
    def from_dict(cls, entry: dict) -> _TableState:
        fields = {
            k: tuple(v) if isinstance(v, list) else v for k, v in entry["table"].items()
        }
        return cls(
            Table(**fields),
            tuple(entry["adopted"]),
            tuple(map(Part._make, entry["parts"])),
        )


@dataclass(frozen=True)
class _KeyLookupResult:
    """Result of a key lookup: match counts per file in ``holders``, unmatched files in ``others``.

    If any file matches, ``keys`` is ready to join (with a broadcast hint if ``few`` is true), and
    every matching row satisfies the ``wanted`` predicate.
    """

    others: list[Part]
    holders: dict[Part, int] = field(default_factory=dict)
    keys: DataFrame | None = None
    wanted: Column | None = None
    few: bool = False


class Ledger:
    """A snapshot of the tables under ``root``, as of opening or this instance's last commit.

    ``id_type`` is the data type of job IDs, ``bigint`` or ``string``. New tables inherit it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self._files = FileSystem(spark, str(root))
        self.root = self._files.qualified(str(root))
        self.version = self._newest_version()
        self._tables: dict[str, _TableState] = {}
        self.marks: dict[str, int] = {}
        self.id_type = "bigint"
        if self.version:
            manifest = json.loads(
                self._files.read_text(self._version_file(self.version))
            )
            self._tables = {
                name: _TableState.from_dict(e) for name, e in manifest["tables"].items()
            }
            self.marks = manifest["marks"]
            self.id_type = (
                manifest.get("id_type") or self._stored(CALCULATIONS).table.types["id"]
            )
            self._release_outboxes()

    @property
    def tables(self) -> dict[str, Table]:
        """Existing tables, keyed by name."""
        return {name: state.table for name, state in self._tables.items()}

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._tables

    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read the table's current rows, or return an empty DataFrame if it does not exist.

        ``near`` is a single-column DataFrame of values of the first key column, used for data
        skipping. The result contains all matching rows, plus any that could not be pruned.
        """
        state = self._stored(table)
        if near is None or not state.parts:
            return self._read(state)
        parts, predicate = key_ranges.prune_files(
            state.table, state.parts, near.toDF(table.key[0])
        )
        return self._read(replace(state, parts=tuple(parts))).filter(predicate)

    def fetch(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return exactly the rows whose first key is in the single-column DataFrame ``keys``.

        Range pruning with ``near`` skips nothing for many scattered keys. This scans the key column
        first and reads other columns, such as archived bodies, only from files with a match.
        """
        state, key_col = self._stored(table), table.key[0]
        keys = materialize(keys.toDF(key_col))
        df = self._rows_of(state.table, self._search(state.table, state.parts, keys))
        if not state.adopted:
            return df
        return df.unionByName(
            matching(self._read(replace(state, parts=())), keys, key_col)
        )

    def paths(self, table: Table) -> list[str]:
        """List the directories and files that hold exactly the table's rows, for external tools."""
        state = self._stored(table)
        return [*state.adopted, *(self._path(table, part) for part in state.parts)]

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Collect changes and publish them atomically, unless the block or a write fails."""
        with ThreadPoolExecutor(_MAX_PARALLEL_STEPS) as pool:
            commit = Commit(self, pool)
            yield commit
        updates = {name: future.result() for name, future in commit.changes.items()}
        if updates:
            self._publish(self._tables | updates, self.marks | commit.marks)
            self._release_outboxes()
            log.info(
                "Version %d of %s changes %s",
                self.version,
                self.root,
                ", ".join(updates),
            )

    def join_small_files(self) -> None:
        """Compact accumulated small files in keyed tables without reading full-size files."""
        with self.commit() as commit:
            for state in self._tables.values():
                if state.table.key and (
                    small_files := key_ranges.small_files(state.parts)
                ):
                    base_state = replace(
                        state, parts=tuple(set(state.parts) - set(small_files))
                    )
                    commit._write(base_state, self._scan(state.table, small_files))

    def compact(self) -> None:
        """Recluster keyed tables where needed, and consolidate unkeyed Parquet tables."""
        with self.commit() as commit:
            for state in self._tables.values():
                table = state.table
                if table.key:
                    needs_compaction = not key_ranges.is_well_clustered(state.parts)
                else:
                    needs_compaction = (
                        table.format == "parquet" and len(self.paths(table)) > 1
                    )
                if needs_compaction:
                    commit.replace(table, self.read(table))

    def _publish(self, tables: dict[str, _TableState], marks: dict[str, int]) -> None:
        entries = {name: asdict(state) for name, state in tables.items()}
        manifest = {"tables": entries, "marks": marks, "id_type": self.id_type}
        if not self._files.publish_text(
            self._version_file(self.version + 1), json.dumps(manifest)
        ):
            raise ConcurrentCommitError(
                f"{self.root} changed since version {self.version} was read"
            )
        self.version, self._tables, self.marks = self.version + 1, tables, marks

    def _release_outboxes(self) -> None:
        """Move committed outbox data out of staging. Also runs on open, for crash recovery."""
        for state in self._tables.values():
            if state.table.outbox and state.parts:
                staging_path = self._path(state.table, state.parts[-1], draft=True)
                if self._files.exists(staging_path):
                    self._files.move(
                        staging_path, self._path(state.table, state.parts[-1])
                    )

    def _stored(self, table: Table) -> _TableState:
        state = self._tables.get(table.name)
        if state is None:
            return self._blank(table)
        if table.key and not state.table.key:
            # The key was added after the table was written, so treat its directories as adopted.
            directories = (self._path(table, part) for part in state.parts)
            return _TableState(
                replace(state.table, key=table.key), (*state.adopted, *directories)
            )
        return state

    def _blank(self, table: Table) -> _TableState:
        return _TableState(with_id_type(table, self.id_type))

    def _read(self, state: _TableState) -> DataFrame:
        if not state.adopted:
            return self._scan(state.table, state.parts)
        reader = self.spark.read.schema(state.table.schema)
        if any("/commit_id=" in path for path in state.adopted):
            reader = reader.option("recursiveFileLookup", True)
        adopted_df = reader.parquet(*map(literal_path, state.adopted)).select(
            *state.table.types
        )
        return (
            adopted_df.union(self._scan(state.table, state.parts))
            if state.parts
            else adopted_df
        )

    def _scan(
        self, table: Table, parts: Collection[Part], draft: bool = False
    ) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, table.schema)
        paths = [literal_path(self._path(table, part, draft)) for part in parts]
        if table.key:
            return self.spark.read.load(
                paths, table.format, table.schema, recursiveFileLookup=True
            )
        base_path = self._folder(table, draft)
        df = self.spark.read.load(paths, table.format, table.schema, basePath=base_path)
        return df.drop(*(name for name in df.columns if name not in table.types))

    def _search(
        self, table: Table, files: Sequence[Part], keys: DataFrame
    ) -> _KeyLookupResult:
        """Find the files that contain the keys, using a semi join that reads only key columns."""
        candidate_files, predicate = (
            key_ranges.prune_files(table, files, keys) if files else ([], None)
        )
        if not candidate_files:
            return _KeyLookupResult(list(files))
        can_broadcast = is_broadcastable(keys)
        keys = (
            broadcast(keys)
            if can_broadcast
            else splittable(keys.distinct(), table.key[0])
        )
        candidates_df = self._scan(table, candidate_files).select(
            *keys.columns, "_metadata.file_path"
        )
        matches = (
            candidates_df.filter(predicate)
            .join(keys, keys.columns, "left_semi")
            .groupBy("file_path")
        )
        counts = {uri_to_path(uri): n_rows for uri, n_rows in matches.count().collect()}
        matched_files = {
            file: n
            for file in candidate_files
            if (n := counts.get(self._path(table, file)))
        }
        if len(matched_files) != len(counts):
            raise RuntimeError(
                f"Spark names the files of {table.name} otherwise than the ledger"
            )
        return _KeyLookupResult(
            [file for file in files if file not in matched_files],
            matched_files,
            keys,
            predicate,
            can_broadcast,
        )

    def _rows_of(self, table: Table, lookup: _KeyLookupResult) -> DataFrame:
        df = self._scan(table, sorted(lookup.holders))
        if not lookup.holders:
            return df
        return df.filter(lookup.wanted).join(lookup.keys, lookup.keys.columns, "semi")[
            df.columns
        ]

    def _folder(self, table: Table, draft: bool = False) -> str:
        return f"{self.root}/{'_drafts/' if draft else ''}{quote(table.name, safe='')}"

    def _path(self, table: Table, part: Part, draft: bool = False) -> str:
        return (
            part.path
            if ":/" in part.path
            else f"{self._folder(table, draft)}/{part.path}"
        )

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so no directory listing is needed.
        """
        version, stride = 0, 1
        while stride:
            if self._files.exists(self._version_file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


class Commit:
    """The pending changes of one commit, at most one per table. Writes run concurrently."""

    def __init__(self, ledger: Ledger, pool: ThreadPoolExecutor):
        self.ledger = ledger
        self.marks: dict[str, int] = {}
        self.changes: dict[str, Future[_TableState]] = {}
        self._pool = pool
        self._version = ledger.version + 1
        self._own = self._new_folder()
        self._added: dict[str, Future[DataFrame]] = {}

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.ledger.has(table):
            self._start(table, self.ledger._blank, table)

    def adopt(self, table: Table, *paths: str) -> None:
        """Register existing Parquet files as the table's data. The files are never modified."""
        if self.ledger.paths(table):
            raise ValueError(f"{table.name} has rows already under {self.ledger.root}")
        qualified_paths = tuple(
            FileSystem(self.ledger.spark, path).qualified(path) for path in paths
        )
        self._start(table, _TableState, table, qualified_paths)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be empty."""
        self._write(self.ledger._blank(table), df)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table as new files."""
        self._write(self.ledger._stored(table), df)

    def upsert(
        self, table: Table, df: DataFrame, keys: DataFrame | None = None
    ) -> None:
        """Insert rows, replacing all existing rows with the same keys.

        If given, ``keys`` lists the keys to replace instead, so a key absent from ``df`` is deleted.
        Only files that contain a replaced key are rewritten; all others are left in place.
        """

        def get_delete_keys() -> DataFrame:
            return (
                self.written(table).select(*table.key)
                if keys is None
                else keys.toDF(*table.key)
            )

        self._write(self.ledger._stored(table), df, get_delete_keys)

    def merge(
        self, table: Table, keys: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the rows matching ``keys`` with the result of applying ``merge_fn`` to them.

        The read and the rewrite share one lookup, so only key columns are read from unmatched files.
        """
        state = self.ledger._stored(table)
        table = state.table
        lookup_future = self._search(state, lambda: keys.toDF(*table.key))

        def compute_merged_rows() -> DataFrame:
            merged_df = merge_fn(self.ledger._rows_of(table, lookup_future.result()))
            return materialize(
                _cast_to_table_types(table, _validate_schema(table, merged_df))
            )

        self._exchange(state, self._submit(compute_merged_rows), lookup_future)

    def written(self, table: Table) -> DataFrame:
        """Wait for and return the rows this commit adds to a table, for use in later steps."""
        if table.name in self._added:
            return self._added[table.name].result()
        table = self.changes[table.name].result().table
        is_staged = table.outbox and self.ledger.version < self._version
        return self.ledger._scan(table, [self._own], is_staged)

    def files_since(
        self, table: Table, known_uris: Collection[str]
    ) -> tuple[list[str], DataFrame]:
        """Wait for a keyed table's write and diff its files against ``known_uris``.

        Return the known URIs that are no longer in the table, and the rows of all new files.
        """
        new_state = self.changes[table.name].result()
        uris = {uri_to_path(uri): uri for uri in known_uris}
        files = {self.ledger._path(table, part): part for part in new_state.parts}
        new_files = [part for path, part in files.items() if path not in uris]
        return [uris[path] for path in uris.keys() - files], self.ledger._scan(
            new_state.table, new_files
        )

    def read(self, table: Table) -> DataFrame:
        """Wait for the table's write, then read it with this commit's changes applied."""
        return self.ledger._read(self.changes[table.name].result())

    def _submit(self, step: Callable, *args) -> Future:
        """Submit a step. It may only wait on earlier steps, as the pool starts them in order."""
        return self._pool.submit(
            inheritable_thread_target(self.ledger.spark)(step), *args
        )

    def _start(
        self, table: Table, change_fn: Callable[..., _TableState], *args
    ) -> None:
        if table.name in self.changes:
            raise ValueError(f"{table.name} is changed twice in one commit")
        self.changes[table.name] = self._submit(change_fn, *args)

    def _write(
        self,
        state: _TableState,
        df: DataFrame,
        get_delete_keys: Callable[[], DataFrame] | None = None,
    ) -> None:
        table = state.table
        df = _validate_schema(state.table, df)
        if not table.key:
            self._start(table, self._add_folder, state, df)
            return
        new_rows_future = self._added[table.name] = self._submit(
            materialize, _cast_to_table_types(table, df)
        )
        self._exchange(state, new_rows_future, self._search(state, get_delete_keys))

    def _exchange(
        self,
        state: _TableState,
        new_rows_future: Future[DataFrame],
        lookup_future: Future[_KeyLookupResult],
    ) -> None:
        """Write the new rows while concurrently rewriting files to remove the matched rows."""
        table = state.table
        self._added[table.name] = new_rows_future
        retained_files_future = self._submit(
            lambda: self._without(table, lookup_future.result())
        )

        def apply_changes() -> _TableState:
            files = [
                *self._add_files(state, new_rows_future.result()),
                *retained_files_future.result(),
            ]
            return _TableState(
                table, parts=tuple(sorted(files, key=lambda f: (f.low, f.high)))
            )

        self._start(table, apply_changes)

    def _new_folder(self) -> Part:
        return Part(f"commit_id={self._version:010d}-{uuid.uuid4().hex[:12]}")

    def _add_folder(self, state: _TableState, df: DataFrame) -> _TableState:
        table = state.table
        output_dir = self.ledger._path(table, self._own, draft=table.outbox)
        writer = df.write.partitionBy(*table.partition_by)
        writer.save(output_dir, table.format, ignoreNullFields=False)
        return replace(state, parts=(*state.parts, self._own))

    def _add_files(self, state: _TableState, df: DataFrame) -> list[Part]:
        table = state.table
        stats = key_ranges.compute_row_stats(state.table, df)
        if not stats.rows:
            return []
        rows_per_file = key_ranges.target_rows_per_file(state.parts, stats.rows)
        return self._save(
            table,
            key_ranges.range_partitioned_writer(table, df, stats.rows, rows_per_file),
            stats,
        )

    def _search(
        self, state: _TableState, get_delete_keys: Callable[[], DataFrame] | None
    ) -> Future[_KeyLookupResult]:
        """Submit a lookup of the keys to delete, computing them only if the table has files."""
        table, keys_future = state.table, None
        if get_delete_keys and (state.adopted or state.parts):
            keys_future = self._submit(
                lambda: materialize(_cast_to_table_types(table, get_delete_keys()))
            )

        def run_lookup() -> _KeyLookupResult:
            files = [*state.parts, *self._adopted_files(state)]
            return (
                self.ledger._search(table, files, keys_future.result())
                if keys_future
                else _KeyLookupResult(files)
            )

        return self._submit(run_lookup)

    def _adopted_files(self, state: _TableState) -> list[Part]:
        """Compute stats for adopted files, copying them if Hive-partitioned by a table column."""
        if not state.adopted:
            return []
        df = self.ledger._read(replace(state, parts=()))
        if any(
            f"/{name}=" in uri for uri in df.inputFiles() for name in state.table.types
        ):
            return self._add_files(state, df)
        return self._named(state.table, key_ranges.compute_file_stats(state.table, df))

    def _without(self, table: Table, lookup: _KeyLookupResult) -> list[Part]:
        """Rewrite matched files without the matched rows; return them with the unmatched files."""
        if not (
            n_remaining := sum(
                file.rows - n_deleted for file, n_deleted in lookup.holders.items()
            )
        ):
            return lookup.others
        df = self.ledger._scan(table, sorted(lookup.holders))
        df = df.withColumn(_ORIGIN_COLUMN, xxhash64("_metadata.file_path"))
        remaining_df = df.join(lookup.keys, list(table.key), "left_anti").select(
            *df.columns
        )
        remaining_df = (
            remaining_df
            if lookup.few
            else remaining_df.hint("rebalance", _ORIGIN_COLUMN)
        )
        _, min_keys, max_keys, row_counts = zip(*lookup.holders)
        writer = key_ranges.origin_partitioned_writer(
            table, remaining_df, _ORIGIN_COLUMN, max(row_counts)
        )
        return lookup.others + self._save(
            table, writer, Part("", min(min_keys), max(max_keys), n_remaining)
        )

    def _save(self, table: Table, writer: DataFrameWriter, stats: Part) -> list[Part]:
        """Run the write and return per-file stats. A single file reuses ``stats`` to skip a scan."""
        output_dir = self._new_folder()
        writer.save(
            self.ledger._path(table, output_dir), table.format, ignoreNullFields=False
        )
        written_df = self.ledger._scan(table, [output_dir])
        if len(uris := written_df.inputFiles()) == 1:
            return self._named(table, [stats._replace(path=uris[0])])
        return self._named(table, key_ranges.compute_file_stats(table, written_df))

    def _named(self, table: Table, files: Sequence[Part]) -> list[Part]:
        prefix = f"{self.ledger._folder(table)}/"
        return [
            file._replace(path=uri_to_path(file.path).removeprefix(prefix))
            for file in files
        ]


def _validate_schema(table: Table, df: DataFrame) -> DataFrame:
    if set(df.columns) != set(table.types):
        raise ValueError(f"{table.name} does not have the columns {df.columns}")
    return df


def _cast_to_table_types(table: Table, df: DataFrame) -> DataFrame:
    return df.select(*(col(name).cast(table.types[name]) for name in df.columns))
