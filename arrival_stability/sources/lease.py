"""A lease-based lock that prevents concurrent runs from writing to the same namespace."""

from __future__ import annotations

import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from arrival_stability.sources.files import SharedPath
from arrival_stability.sources.warehouse import Warehouse

LEASE_SECONDS = 300
RETRY_SECONDS = 2


class NamespaceLockedError(RuntimeError):
    """Raised when another run holds the lease on the namespace."""


@contextmanager
def sole_run(
    warehouse: Warehouse,
    lease_seconds: float = LEASE_SECONDS,
    patience_seconds: float = 0,
) -> Iterator[None]:
    """Hold an exclusive lease on the namespace, or raise `NamespaceLockedError` after waiting `patience_seconds`.

    Each run writes its lease file before checking for others, so if two start at once, at least one
    backs off. A heartbeat thread renews the lease until the context exits. A killed run's lease expires
    after `lease_seconds` and is then ignored. Lease ages are measured with the file system's clock.
    """
    lease_folder = f"{warehouse.location}/_leases"
    lease_id = uuid.uuid4().hex
    lease_file = SharedPath(warehouse.spark, f"{lease_folder}/{lease_id}")
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 5):
            lease_file.write_text("")

    def is_only_active_lease() -> bool:
        leases = SharedPath(warehouse.spark, lease_folder).children()
        now = leases.pop(lease_id)
        return all(now - renewed_at >= lease_seconds for renewed_at in leases.values())

    deadline = time.monotonic() + patience_seconds
    lease_file.write_text("")
    while not is_only_active_lease():
        lease_file.remove()
        if time.monotonic() >= deadline:
            raise NamespaceLockedError(
                f"Another run is working in {warehouse.namespace}, or was killed within the last {lease_seconds:g} s."
            )
        time.sleep(random.uniform(0, RETRY_SECONDS))
        lease_file.write_text("")

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease_file.remove()
