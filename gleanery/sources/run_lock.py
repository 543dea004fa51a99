"""A lease-based lock that prevents concurrent runs from modifying the same output."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from gleanery.errors import ConcurrentRunError
from gleanery.sources.filesystem import Folder

LEASE_SECONDS = 120.0


@contextmanager
def run_lock(folder: Folder, lease_seconds: float = LEASE_SECONDS) -> Iterator[None]:
    """Hold an exclusive lock for the duration of the block, or raise ``ConcurrentRunError``.

    Each run writes a marker file before checking for others, so at least one of two concurrent runs detects the
    conflict. A heartbeat renews the marker. A killed run's marker expires after one lease period and needs no cleanup.
    """
    with folder.marker() as marker_name:
        mtimes = folder.modified_times()
        now = mtimes.pop(marker_name)
        if any(now - mtime < lease_seconds for mtime in mtimes.values()):
            raise ConcurrentRunError(
                f"Another run is active, or was killed less than {lease_seconds:.0f} s ago."
            )
        stop_event = threading.Event()

        def renew_lease() -> None:
            while not stop_event.wait(lease_seconds / 4):
                folder.write(marker_name, "")

        heartbeat = threading.Thread(target=renew_lease, daemon=True)
        heartbeat.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat.join()
