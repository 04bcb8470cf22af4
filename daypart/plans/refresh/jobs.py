"""Jobs that build and refresh the enriched table: full rebuild, append and incremental merge."""

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from daypart import schemas
from daypart.operators.changes import insert, find_new_rows
from daypart.plans.enrichment.enricher import EVENT_COLUMNS, Enricher
from daypart.plans.geo.lookup import address_sampler
from daypart.plans.loading.loader import Loader, raw_columns
from daypart.plans.logs.views import logs_v2
from daypart.session import checkpoint_to_shared_dir
from daypart.sources.stage import Stage
from daypart.sources.table import Grain, CommitMetadata, Table

log = logging.getLogger(__name__)

# Column list used by legacy merges. Their rows have a null local time until ``repairs`` backfills it.
COLUMNS_WITHOUT_LOCAL_TIME = tuple(
    name for name in schemas.ENRICHED.names if name != "game_event_ltz"
)


class RowCounts(NamedTuple):
    before: int
    after: int


def build_from_files(
    spark: SparkSession,
    feeds: Iterable[Stage],
    enricher: Enricher,
    output_dir: str,
    grain: Grain | None = "day",
) -> Table:
    """Run the full batch job: load new files into ``<output_dir>/raw``, then replace ``<output_dir>/enriched``."""
    raw = Table.create(spark, f"{output_dir}/raw", schemas.RAW, if_exists="keep")
    for feed in feeds:
        Loader(raw, raw_columns).load(feed)
    return Table.create(
        spark,
        f"{output_dir}/enriched",
        schemas.ENRICHED,
        enricher.enrich_raw(raw.read()),
        time_column="game_event_utc",
        grain=grain,
        if_exists="replace",
    )


def append_all(enriched: Table, df: DataFrame) -> RowCounts:
    """Append enriched rows without checking for existing ones. Not idempotent: a rerun inserts duplicates."""
    count_before = enriched.read().count()
    counts = RowCounts(count_before, count_before + enriched.append(df).count())
    log.info("%s went from %d to %d rows", enriched.path, *counts)
    return counts


def merge_events(
    enriched: Table,
    events: DataFrame,
    enricher: Enricher,
    columns: Sequence[str] | None = None,
    notes: CommitMetadata | None = None,
) -> int:
    """Enrich and insert events whose merge key is not in the table, and return the inserted row count.

    Enrichment does not change the key (gamer, UTC time, event name), so existing events are filtered out first.
    This shuffles four columns instead of eleven and avoids enriching events that are already stored.
    """
    new_events_df = find_new_rows(
        enriched, events.select(*EVENT_COLUMNS), schemas.BUSINESS_NAMES
    )
    return insert(
        enriched,
        enricher.enrich(new_events_df, sample=address_sampler(events)),
        columns,
        notes,
    )


def merge_raw(
    enriched: Table,
    raw: DataFrame,
    enricher: Enricher,
    columns: Sequence[str] | None = None,
    notes: CommitMetadata | None = None,
) -> int:
    """Run ``merge_events`` on the version 2 records of a raw table."""
    events = logs_v2(raw).select(*EVENT_COLUMNS)
    if enriched.size_bytes:
        # The merge reads the events more than once, so checkpoint them to avoid reparsing the JSON.
        events = checkpoint_to_shared_dir(events)
    return merge_events(enriched, events, enricher, columns, notes)
