"""A single-writer, crash-safe commit protocol for a directory of Parquet files.

A plain append becomes visible file by file, and two concurrent runs both succeed, which would
lose rows behind the archive's high-water mark or duplicate them. Instead, a writer acquires a
lock, has Spark write to a hidden staging directory, records the files to replace in a manifest,
and only then moves the new files in. The next lock holder completes any interrupted commit before
reading.

Replaced files are removed from the table. Those created by this run are deleted. All others are
moved to the sibling directory `<table>.retired`, where the storage owner must expire them.
"""

import json
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from threading import Event, Thread

from py4j.protocol import Py4JJavaError

from askledger.sources.files import Location, generate_run_scoped_name

# The lock holder renews its lease six times per period and is presumed dead if the lease expires.
LEASE_SECONDS = 60.0

VISIBLE_FILE_GLOB = "[^_.]*"

_LOCK_DIR = "_lock"
_STAGING_PREFIX = "_staging"
_REPLACED_MANIFEST = "_replaced.json"


@contextmanager
def write_lock(root: Location) -> Iterator[Location]:
    """Block until the write lock on `root` is acquired, then finish or discard interrupted commits.

    Yields a token file that exists for as long as the lock is held.
    """
    lock_dir, stop_event = root / _LOCK_DIR, Event()
    while not (token := _try_lock(root)):
        time.sleep(0.2)

    def renew_lease() -> None:
        while not stop_event.wait(LEASE_SECONDS / 6):
            with suppress(Py4JJavaError):
                token.touch(time.time())

    Thread(target=renew_lease, daemon=True).start()
    try:
        for name in root.names(f"{_STAGING_PREFIX}-*"):
            _finalise_commit(root, root / name)
        yield token
    finally:
        stop_event.set()
        released_dir = root / generate_run_scoped_name("_released")
        if token.exists() and lock_dir.try_move_to(released_dir):
            released_dir.remove()


def has_pending_commit(root: Location) -> bool:
    return bool(root.names(f"{_STAGING_PREFIX}-*/{_REPLACED_MANIFEST}"))


def commit_files(
    root: Location,
    token: Location,
    write: Callable[[Location], None],
    replaced_files: Iterable[str],
) -> list[str]:
    """Stage new files and commit them in place of `replaced_files`.

    `write` must create partition directories under the path it is given. `token` is the file
    yielded by `write_lock`. Returns the added files; all file names are relative to `root`.
    """
    staging_dir = root.new_child(_STAGING_PREFIX)
    try:
        (staging_dir / "_note").write_text(json.dumps(list(replaced_files)))
        write(staging_dir / "rows")
        if not token.exists():
            raise RuntimeError(f"the lock on {root.path} ran out; nothing was changed")
        (staging_dir / "_note").move_to(staging_dir / _REPLACED_MANIFEST)
    except BaseException:
        staging_dir.remove()
        raise
    return _finalise_commit(root, staging_dir)


def _try_lock(root: Location) -> Location | None:
    """Try to acquire the lock with a directory rename, which only one contender can win."""
    lock_dir = root / _LOCK_DIR
    # The lock can be removed concurrently, which some file systems report as an error.
    with suppress(Py4JJavaError):
        if lock_dir.exists():
            renewal_times = lock_dir.modification_times("*") + root.modification_times(
                _LOCK_DIR
            )
            if renewal_times and time.time() - max(renewal_times) > LEASE_SECONDS:
                _retire_file(root, lock_dir, "locks")
            return None
    with root.temporary_child("_claim") as claim_dir:
        (claim_dir / f"{claim_dir.name}.holder").write_text("")
        with suppress(Py4JJavaError):
            claim_dir.try_move_to(lock_dir)
    # A rename that loses the race does not fail; it nests the claim in the winner's directory.
    token = lock_dir / f"{claim_dir.name}.holder"
    return token if token.exists() else None


def _finalise_commit(root: Location, staging_dir: Location) -> list[str]:
    """Move staged files in before retiring the replaced ones, so that no row is ever missing."""
    added_files = []
    if (staging_dir / _REPLACED_MANIFEST).exists():
        for partition in (staging_dir / "rows").names("*=*"):
            (root / partition).make_folder()
            for file in _list_data_files(staging_dir / f"rows/{partition}"):
                added_files.append(
                    f"{partition}/{generate_run_scoped_name('part')}.parquet"
                )
                file.move_to(root / added_files[-1])
        replaced_files = json.loads((staging_dir / _REPLACED_MANIFEST).read_text())
        for file in replaced_files:
            if (root / file).exists():
                _retire_file(root, root / file, file.partition("/")[0])
        for partition in {file.partition("/")[0] for file in replaced_files}:
            if (root / partition).exists() and not (root / partition).names(
                VISIBLE_FILE_GLOB
            ):
                _retire_file(root, root / partition, "emptied")
    _retire_file(root, staging_dir, "staged")
    return added_files


def _list_data_files(directory: Location) -> Iterator[Location]:
    for name in directory.names(VISIBLE_FILE_GLOB):
        yield from (
            _list_data_files(directory / name) if "=" in name else [directory / name]
        )


def _retire_file(root: Location, location: Location, subdir: str) -> None:
    if location.is_own:
        location.remove()
    else:
        retired_dir = root.with_suffix(".retired") / subdir
        retired_dir.make_folder()
        location.move_to(retired_dir / f"{time.time_ns()}-{location.name}")
