"""Crash-safe commit protocol that moves staged directories to their final paths.

The new state is first written to `_next.json`, a write-ahead manifest that also lists the required renames. This is
the commit point: the next process to open the location completes any pending renames. Finally, the manifest is renamed
to `_state.json`. Requires atomic directory renames, as provided by HDFS or a hierarchical object store.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any

from vigilake.sources.storage import commit_staged_folders

STATE = "_state.json"
NEXT_STATE = "_next.json"
SUPERSEDED = "_superseded"
# Timeout after which another process's pending commit is considered abandoned.
PATIENCE_SECONDS = 60

_PROCESS = uuid.uuid4().hex
_locks: dict[str, threading.RLock] = defaultdict(threading.RLock)


def has_pending_moves(root: commit_staged_folders) -> bool:
    """Return whether the location has an unfinished commit."""
    return (root / NEXT_STATE).exists()


def _move(root: commit_staged_folders, source: str, target: str) -> None:
    if (root / source).exists() and not (root / target).exists():
        (root / target.rpartition("/")[0]).make_folder()
        (root / source).move_to(root / target)


def _finish(root: commit_staged_folders) -> None:
    manifest = (root / NEXT_STATE).read_json()
    for name in (*manifest["outgoing"], STATE):
        _move(root, name, f"{SUPERSEDED}/{manifest['version']}/{name}")
    for name in manifest["incoming"]:
        _move(root, f"{manifest['staging']}/{name}", name)
    _move(root, NEXT_STATE, STATE)


def _is_abandoned(root: commit_staged_folders) -> bool:
    """Wait for the writer to finish or time out, then return whether its commit is still pending.

    Does not wait for a writer in this process, since an active one would hold the lock.
    """
    state = (root / NEXT_STATE).read_json()
    while (
        state["process"] != _PROCESS
        and time.time() < state["time"] + PATIENCE_SECONDS
        and has_pending_moves(root)
    ):
        time.sleep(0.1)
    return has_pending_moves(root)


def current_state(root: commit_staged_folders) -> dict[str, Any]:
    """Recover any abandoned commit and return the latest committed state, or an empty dict if there is none."""
    with _locks[root.location]:
        if root.is_file():
            return {}
        if has_pending_moves(root) and _is_abandoned(root):
            _finish(root)
        return (root / STATE).read_json() if (root / STATE).exists() else {}


def read_current_state(
    root: commit_staged_folders,
    staging: str,
    folders: Sequence[str],
    state: Mapping[str, Any],
) -> None:
    """Commit `state`, replacing `folders` with their counterparts in `staging` and removing those that have none.

    Previous data is archived in `_superseded/<version>`. Raises `FileExistsError` if another writer committed first.
    """
    with _locks[root.location]:
        if current_state(root).get("version", 0) != state["version"] - 1:
            raise FileExistsError(
                f"Another job has published version {state['version']} at {root.location}"
            )
        existing_folders = [name for name in folders if (root / name).exists()]
        moves = {"staging": staging, "outgoing": existing_folders, "incoming": folders}
        (root / NEXT_STATE).create_json(
            {**state, **moves, "process": _PROCESS, "time": time.time()}
        )
        _finish(root)
