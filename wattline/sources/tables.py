"""Plain partitioned Parquet tables that support safe updates and job restarts.

Any tool can read a table by its path. Unlike Spark's overwrite mode, a write may read the rows it
replaces, and an interrupted write loses no data (see ``swaps``). An update rewrites only the files
that contain changed rows. Each table supports one writer at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from wattline.operators.lookup import broadcast_if_small
from wattline.session import checkpointed, configure_listing_parallelism
from wattline.sources.folders import Folder
from wattline.sources.layout import Layout
from wattline.sources.swaps import (
    StagedWrite,
    recover_interrupted_writes,
    read_state,
    list_visible_entries,
)

# The column added by ``Table.located`` that holds each row's file path.
FILE_COLUMN = "_file"


class SchemaChangedError(ValueError):
    """The incoming schema doesn't match the stored table's schema."""


class Batch(NamedTuple):
    """A micro-batch, identified by its stream's checkpoint ID and its batch number."""

    stream: str
    number: int


@dataclass(frozen=True)
class _TableState:
    columns: dict[str, str]
    layout: Layout
    batches: dict[str, int] = field(default_factory=dict)
    write: str | None = None


class Table:
    """A Parquet table. ``layout`` applies on create or overwrite; updates use the stored layout."""

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout = Layout()
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self.path, self.layout = self._folder.path, layout

    def exists(self) -> bool:
        return self.version() is not None

    def version(self) -> str | None:
        """Return the ID of the latest write, or None if the table doesn't exist."""
        state = self._settled()
        return state and state.write

    def has_batch(self, batch: Batch) -> bool:
        """Return whether the micro-batch has already been committed to the table."""
        state = self._settled()
        return state is not None and batch.number <= state.batches.get(batch.stream, -1)

    def require_columns_of(self, df: DataFrame) -> None:
        """Fail fast with ``SchemaChangedError`` if ``df`` doesn't match the table's schema."""
        self._base_for(df)

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Read the current rows, optionally pruned by a predicate on the partition columns."""
        state = self._state()
        if state is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._scan(
            state, [""] if list_visible_entries(self._folder) else [], partition_filter
        )

    def located(self, df: DataFrame) -> DataFrame:
        """Read the partitions that ``df`` maps to, with each row's file path in ``FILE_COLUMN``."""
        state = self._settled() or self._new_state(df)
        return self._scan(state, self._partitions_of(state, df), with_file=True)

    def overwrite(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        replaced_paths = list_visible_entries(self._folder) if self.exists() else []
        self._commit(self._new_state(df), df, replaced_paths, batch)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        self.overwrite(df)
        return self.read()

    def append(self, df: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Append ``df`` as new files and return a checkpoint of the appended rows."""
        state, df = self._base_for(df), checkpointed(df)
        self._commit(state, None if df.isEmpty() else df, batch=batch)
        return df

    def rewrite(
        self,
        outdated: DataFrame,
        keep: Callable[[DataFrame], DataFrame],
        added: DataFrame,
        batch: Batch | None = None,
    ) -> None:
        """Rewrite the files containing ``outdated`` rows and append ``added`` in a single commit.

        ``outdated`` must come from ``located``. ``keep`` receives all rows of the affected files
        and returns the ones to retain.
        """
        state = self._base_for(added)
        depth = len(state.layout.levels) + 1
        paths = [path for (path,) in outdated.select(FILE_COLUMN).distinct().collect()]
        files = [unquote("/".join(path.split("/")[-depth:])) for path in paths]
        if files:
            added = keep(self._scan(state, files)).select(added.columns).union(added)
        self._commit(
            state, added if files or not added.isEmpty() else None, files, batch
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        resolve_conflicts: Callable[[DataFrame], DataFrame] | None = None,
        batch: Batch | None = None,
        ignoring: Sequence[str] = (),
        inserts: DataFrame | None = None,
    ) -> None:
        """Upsert rows on a unique key that determines their partition.

        An incoming row replaces the stored row, unless ``resolve_conflicts`` is given to reduce
        their union to one row per key. Unchanged rows are skipped; columns in ``ignoring`` are
        excluded from that comparison. ``inserts`` holds additional rows whose keys are known to be
        new. They are added in the same commit without being compared or checkpointed.
        """

        def with_inserts(merged_df: DataFrame) -> DataFrame:
            return merged_df if inserts is None else merged_df.unionByName(inserts)

        state, keys = self._base_for(df), list(keys)
        if state.write is None:
            self._commit(state, with_inserts(df), batch=batch)
            return
        source_df = checkpointed(df)
        source_keys_df = broadcast_if_small(source_df.select(keys))
        matched_df = checkpointed(
            self.located(source_df).join(source_keys_df, keys, "semi")
        )
        resolved_df = (
            resolve_conflicts(source_df.unionByName(matched_df.drop(FILE_COLUMN)))
            if resolve_conflicts
            else source_df
        )

        row_struct = struct(
            *(name for name in df.columns if name not in ignoring)
        ).alias("_row")
        diff_df = resolved_df.select("*", row_struct).join(
            matched_df.select(row_struct), "_row", "anti"
        )
        changed_df = checkpointed(diff_df.select(df.columns))
        changed_keys_df = broadcast_if_small(changed_df.select(keys))
        outdated_df = matched_df.join(changed_keys_df, keys, "semi")
        added_df = with_inserts(changed_df)
        self.rewrite(
            outdated_df,
            lambda stored_df: stored_df.join(changed_keys_df, keys, "anti"),
            added_df,
            batch,
        )

    def compact(self) -> None:
        """Compact the small files left by incremental updates into fewer, larger files."""
        state = self._settled()
        self._commit(state, self.read(), list_visible_entries(self._folder))

    def _state(self) -> _TableState | None:
        if (metadata := read_state(self._folder)) is None:
            return None
        layout = Layout(**metadata["layout"])
        return _TableState(
            metadata["columns"], layout, metadata["batches"], metadata["write"]
        )

    def _settled(self) -> _TableState | None:
        recover_interrupted_writes(self._folder)
        return self._state()

    def _new_state(self, df: DataFrame) -> _TableState:
        return _TableState(dict(df.drop(*self.layout.levels).dtypes), self.layout)

    def _base_for(self, df: DataFrame) -> _TableState:
        """Validate the schema of ``df`` and return the table state, or a new one if none exists."""
        state = self._settled() or self._new_state(df)
        if list(state.columns.items()) != df.dtypes:
            raise SchemaChangedError(
                f"{self.path} holds {state.columns}, not {dict(df.dtypes)}"
            )
        return state

    def _commit(
        self,
        state: _TableState,
        df: DataFrame | None,
        replaced_paths: Sequence[str] = (),
        batch: Batch | None = None,
    ) -> None:
        if df is None and batch is None and state.write:
            return
        if self._state() is None and list_visible_entries(self._folder):
            raise FileExistsError(
                f"{self.path} holds files that aren't a stored table's"
            )
        staged_write = StagedWrite(self._folder)
        if df is not None:
            writer = state.layout.arrange(df).write.partitionBy(*state.layout.levels)
            writer.parquet(staged_write.path, compression="snappy")
        batches = state.batches | ({batch.stream: batch.number} if batch else {})
        staged_write.commit(replaced_paths, asdict(state) | {"batches": batches})

    def _partitions_of(self, state: _TableState, df: DataFrame) -> list[str]:
        """Return the existing partition directories for ``df``, listing only their ancestors."""
        if not list_visible_entries(self._folder):
            return []
        target_paths, folders = state.layout.partitions_of(df), [""]
        path_prefixes = {
            path[:end]
            for path in target_paths
            for end, c in enumerate(f"{path}/")
            if c == "/"
        }
        for _ in state.layout.levels:
            children = (
                name
                for folder in folders
                for name in list_visible_entries(self._folder, folder)
            )
            folders = [name for name in children if unquote(name) in path_prefixes]
        return folders

    def _scan(
        self,
        state: _TableState,
        relative_paths: Sequence[str],
        partition_filter: Column | None = None,
        with_file: bool = False,
    ) -> DataFrame:
        columns = state.columns.items()
        path = col("_metadata.file_path") if relative_paths else lit("")
        file_columns = [path.alias(FILE_COLUMN)] if with_file else []
        if not relative_paths:
            null_columns = (
                lit(None).cast(dtype).alias(name) for name, dtype in columns
            )
            return self._spark.range(0).select(*null_columns, *file_columns)
        configure_listing_parallelism(self._spark)
        reader = self._spark.read.schema(
            ", ".join(f"`{name}` {dtype}" for name, dtype in columns)
        )
        df = reader.option("basePath", self.path).parquet(
            *(f"{self.path}/{p}" for p in relative_paths)
        )
        pruned_df = df if partition_filter is None else df.filter(partition_filter)
        return pruned_df.select(*state.columns, *file_columns)
