"""A rename-based commit protocol that lets the next job recover an interrupted write.

Names that start with an underscore are hidden from every Parquet reader::

    <table>/<partition>/part-*.snappy.parquet    current data only
    <table>/_table.json                          schema, layout and last write ID
    <table>/_staging/<write>/                    a pending write
    <table>/_superseded/<write>/                 files from earlier runs that the write replaced

A write is committed once its ``_table.json`` exists in its staging directory. The renames that
follow are idempotent and can be resumed at any point. Replaced files are deleted if the current
process wrote them, so they don't accumulate in a long-running stream. Files from earlier runs are
archived, never deleted.
"""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence

from wattline.sources.folders import Folder

_STATE_FILE = "_table.json"
# Spark includes the write job's ID in each file name.
_JOB_ID_PATTERN = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?=[^/]*$)")

# Write IDs, Spark job IDs and partition directories created by this process.
_made_here: set[str] = set()


class UnfinishedWriteError(RuntimeError):
    """A commit is in progress, or was interrupted and its job must be rerun."""


def read_state(table: Folder) -> dict | None:
    """Return the last write's state, with its ID under ``write``, or None if there is no table."""
    if table.matching(f"_staging/*/{_STATE_FILE}"):
        raise UnfinishedWriteError(f"a write to {table.path} hasn't finished")
    return _read_state_file(table)


def recover_interrupted_writes(table: Folder) -> None:
    for name in table.matching(f"_staging/*/{_STATE_FILE}"):
        _apply_swap(table, json.loads(table.read_text(name)))


def list_visible_entries(table: Folder, name: str = "") -> list[str]:
    """List the non-hidden files and partition directories directly under ``name``."""
    return table.matching(f"{name}/[^_.]*")


class StagedWrite:
    """A write whose Parquet files are staged in a separate directory, then committed to a table."""

    def __init__(self, table: Folder) -> None:
        self._table, self._id = table, uuid.uuid4().hex
        self._staging = f"_staging/{self._id}"
        self._follows = _get_last_write_id(table)
        self.path = f"{table.path}/{self._staging}"

    def commit(self, replaced: Sequence[str], state: dict) -> None:
        """Swap the ``replaced`` files or directories for the staged files and record ``state``."""
        if _get_last_write_id(self._table) != self._follows:
            raise FileExistsError(
                f"{self._table.path} was written by another run meanwhile"
            )
        _made_here.update(filter(None, [self._id, self._find_job_id()]))
        replaced = self._as_whole_folders(replaced)
        state = state | {"write": self._id, "replaced": replaced}
        self._table.publish_text(f"{self._staging}/{_STATE_FILE}", json.dumps(state))
        published_paths = _apply_swap(self._table, state)
        self._table.remove(self._staging)
        self._free_own_files(replaced)
        _made_here.update(
            f"{self._table.path}/{name}"
            for name in published_paths
            if not _extract_job_id(name)
        )

    def _find_job_id(self) -> str | None:
        entries = [self._staging]
        while entries and not entries[0].endswith(".parquet"):
            entries = list_visible_entries(self._table, entries[0])
        return _extract_job_id(entries[0]) if entries else None

    def _as_whole_folders(self, names: Sequence[str]) -> list[str]:
        """Collapse files to their directory if it holds nothing else, so one rename moves them all.

        Paths created by this process are never merged with others, as only the former are deleted.
        """
        files_by_folder = defaultdict(list)
        collapsed_paths = []
        for name in names:
            files_by_folder[name.rpartition("/")[0]].append(name)
        for folder, files in files_by_folder.items():
            has_same_owner = (
                folder and len(set(map(self._is_made_here, [folder, *files]))) == 1
            )
            can_collapse = has_same_owner and set(
                self._table.matching(f"{folder}/*")
            ) == set(files)
            collapsed_paths += [folder] if can_collapse else files
        return collapsed_paths

    def _is_made_here(self, name: str) -> bool:
        return (_extract_job_id(name) or f"{self._table.path}/{name}") in _made_here

    def _free_own_files(self, replaced: Sequence[str]) -> None:
        archive_dir = f"_superseded/{self._id}"

        def is_owned_by_process(name: str) -> bool:
            if name == _STATE_FILE:
                return self._follows in _made_here
            return (
                self._is_made_here(name)
                and self._jobs_below(f"{archive_dir}/{name}") <= _made_here
            )

        archived_paths = [*replaced, _STATE_FILE] if self._follows else []
        owned_paths = list(filter(is_owned_by_process, archived_paths))
        for name in [""] if owned_paths == archived_paths else owned_paths:
            self._table.remove(f"{archive_dir}/{name}")

    def _jobs_below(self, name: str) -> set[str | None]:
        """Return the job IDs of the files at or under a path, with None for entries without one."""
        entries = [] if _extract_job_id(name) else self._table.matching(f"{name}/*")
        return set().union(*map(self._jobs_below, entries)) or {_extract_job_id(name)}


def _apply_swap(table: Folder, state: dict) -> list[str]:
    """Apply any pending renames and return the paths moved into the table."""
    staging_dir = f"_staging/{state['write']}"
    archive_dir = f"_superseded/{state['write']}"
    for name in [*state["replaced"], _STATE_FILE]:
        if table.exists(name) and not table.exists(f"{archive_dir}/{name}"):
            table.move(name, f"{archive_dir}/{name}")

    def publish_staged_entries(folder: str) -> Iterator[str]:
        for staged_path in list_visible_entries(table, folder):
            name = staged_path.removeprefix(f"{staging_dir}/")
            if table.exists(name):
                yield from publish_staged_entries(staged_path)
            else:
                table.move(staged_path, name)
                yield name

    published_paths = list(publish_staged_entries(staging_dir))
    table.move(f"{staging_dir}/{_STATE_FILE}", _STATE_FILE)
    return published_paths


def _read_state_file(table: Folder) -> dict | None:
    return (
        json.loads(table.read_text(_STATE_FILE)) if table.exists(_STATE_FILE) else None
    )


def _get_last_write_id(table: Folder) -> str | None:
    return (read_state(table) or {}).get("write")


def _extract_job_id(file_path: str) -> str | None:
    match = _JOB_ID_PATTERN.search(file_path)
    return match and match[0]
