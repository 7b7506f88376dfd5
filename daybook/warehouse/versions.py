"""Transaction log of numbered JSON manifests, one per committed warehouse state."""

import json
from typing import Any

from daybook.folders import Folder

# "tables" maps a name to {"columns": {name: type}, "folders": {path: partition value or None}},
# "views" maps a name to SQL, and "marks" maps a name to any JSON value.
State = dict[str, dict[str, Any]]


class VersionLog:
    """An append-only log of manifests numbered from 1 without gaps. They are immutable and must never be deleted."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._number = 0
        self._state: State = {"tables": {}, "views": {}, "marks": {}}

    def latest(self) -> State:
        """Return the latest state, using exponential search because directory listing slows as the log grows."""
        version, step = self._number, 1
        while step:
            if self._folder.exists(_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._number:
            self._number, self._state = version, json.loads(
                self._folder.read_text(_file_name(version))
            )
        return self._state

    def add(self, state: State) -> bool:
        """Commit `state` as the version after `latest`. Return False if another process committed it first."""
        return self._folder.create_text(
            _file_name(self._number + 1), json.dumps(state, indent=1)
        )


def _file_name(version: int) -> str:
    return f"{version:012d}.json"
