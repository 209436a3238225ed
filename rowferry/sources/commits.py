"""A commit log of numbered JSON files. The latest commit points to the warehouse's current folders."""

import json
import threading
from typing import Any

from rowferry.sources.filesystem import Folder

_COMMITS_DIR = "commits"


class CommitLog:
    """Key-value state that is committed atomically. Hold ``lock`` across each read-modify-write."""

    def __init__(self, folder: Folder):
        self.lock = threading.RLock()
        self._folder = folder
        self._values: dict[str, Any] = {}
        # Commits are numbered consecutively from 0, so the file count identifies the latest one.
        self._next = max(folder.count(_COMMITS_DIR, "*.json") - 1, 0)

    def latest(self) -> dict[str, Any]:
        """Return a snapshot of the latest values committed by any writer. Later commits do not mutate it."""
        with self.lock:
            while self._folder.exists(self._next_file()):
                self._values = json.loads(self._folder.read_text(self._next_file()))
                self._next += 1
            return self._values

    def add(self, changes: dict[str, Any]) -> None:
        """Commit new values. Fails if another application has already written the next commit number."""
        values = self._values | changes
        self._folder.write_text(self._next_file(), json.dumps(values))
        self._values = values
        self._next += 1

    def _next_file(self) -> str:
        return f"{_COMMITS_DIR}/{self._next:012d}.json"
