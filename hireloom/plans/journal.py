"""A durable record of which mart tables are complete and what they were built from."""

import json

from hireloom import __version__
from hireloom.mart.model import Mart
from hireloom.sources import files
from hireloom.sources.stores import TableStore

JOURNAL_FOLDER = "_journal"


class RefreshJournal:
    """Tracks refresh progress with one JSON entry per table, stored alongside the tables.

    An entry is cleared before its table is written and populated afterwards, so a partial write
    never counts as complete. It records the settings and an input fingerprint, so a table is reused
    only by a run that would produce exactly the same rows.
    """

    def __init__(self, mart: Mart, target: TableStore):
        self._target = target
        self._folder = files.child(target.root, JOURNAL_FOLDER)
        self._built_from = {
            "version": __version__,
            "settings": repr(mart.settings),
            "inputs": mart.staged.fingerprint(),
        }

    def finished_in(self, table_name: str) -> int | None:
        """Return the number of the run that completed a table, or `None` if it must be built."""
        entry_json = files.read_text(self._target.spark, self._path(table_name))
        try:
            entry = json.loads(entry_json or "")
        except json.JSONDecodeError:
            return None
        is_up_to_date = (
            self._built_from["inputs"] is not None
            and entry["built_from"] == self._built_from
        )
        return (
            entry["run"] if is_up_to_date and self._target.exists(table_name) else None
        )

    def begin(self, table_name: str) -> None:
        """Mark a table as incomplete before it is overwritten."""
        files.write_text(self._target.spark, self._path(table_name))

    def finish(self, table_name: str, run: int) -> None:
        """Mark a table as complete."""
        entry_json = json.dumps({"built_from": self._built_from, "run": run})
        files.write_text(self._target.spark, self._path(table_name), entry_json)

    def _path(self, table_name: str) -> str:
        return files.child(self._folder, f"{table_name}.json")
