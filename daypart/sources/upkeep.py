"""Maintenance for tables that are written every few minutes."""

import logging

from daypart.sources.table import Grain, Table
from daypart.streaming.change_stream import get_min_consumed_batch

log = logging.getLogger(__name__)


def compact(table: Table, grain: Grain | None = None) -> int:
    """Compact the batches that every change stream has consumed, and return the number of files replaced.

    ``Table.unused_paths`` then lists the paths that can be deleted once no running job is reading them.
    """
    file_count = table.compact(get_min_consumed_batch(table), grain)
    log.info("Compacted %d files of %s", file_count, table.path)
    return file_count
