"""Crash-safe file replacement using staged writes.

Spark overwrites a folder by deleting the old files before moving in the new ones. To avoid data
loss, new rows are fully staged before any existing data is modified. If the writer crashes after
that point, the next writer can complete the replacement.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from quotelake.folders import Folder

_STAGING_DIR = ".staging"
_READY_MARKER = "_READY"
_APPLIED_MARKER = "_APPLIED"

logger = logging.getLogger(__name__)


@contextmanager
def staged_change(root: Folder, apply: Callable[[Folder], None]) -> Iterator[Folder]:
    """Yield a staging folder, then commit it with `apply`, which must be idempotent."""
    with root.child(_STAGING_DIR).temporary_child(
        "replacement", keep_on_failure=True
    ) as staging_dir:
        yield staging_dir
        staging_dir.mark(_READY_MARKER)
        apply(staging_dir)
        staging_dir.mark(_APPLIED_MARKER)


def recover_staged_writes(root: Folder, apply: Callable[[Folder], None]) -> None:
    """Apply any fully staged writes left uncommitted by a crashed writer."""
    staging_root = root.child(_STAGING_DIR)
    for staging_dir in map(staging_root.child, staging_root.names()):
        markers = staging_dir.names()
        if _READY_MARKER in markers and _APPLIED_MARKER not in markers:
            logger.warning(
                "completing the interrupted replacement in %s", staging_dir.location
            )
            apply(staging_dir)
            staging_dir.mark(_APPLIED_MARKER)
