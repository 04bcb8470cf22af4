"""Batch writers that enrich or deduplicate incoming events.

Like ``IncrementalSummaryTable.upsert``, each takes a batch and commit metadata, so it can consume a directory of
Parquet files via ``create_exactly_once_job`` or a landing table via ``ChangeStream.consumer``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daypart.operators.changes import find_new_rows
from daypart.operators.frames import all_not_null
from daypart.plans.enrichment.enricher import Enricher
from daypart.schemas import ENRICHED, EVENT_KEY, LANDING, LINEAGE_COLUMNS
from daypart.sources.table import CommitMetadata, Table
from daypart.streaming.job import Write

_PAYLOAD_COLUMNS = ("ip_address", *LINEAGE_COLUMNS)

ENRICHED_WITH_LINEAGE = StructType(
    [*(LANDING[name] for name in LINEAGE_COLUMNS), *ENRICHED]
)
UNIQUE_EVENTS = StructType([LANDING[name] for name in (*EVENT_KEY, *_PAYLOAD_COLUMNS)])


def make_enrichment_writer(target: Table, enricher: Enricher) -> Write:
    """Return a writer that enriches each batch and appends it to ``target``, preserving file lineage."""
    return lambda batch_df, metadata: target.append(
        enricher.enrich(batch_df, keep=LINEAGE_COLUMNS), metadata
    )


def make_deduplication_writer(target: Table, quarantine: Table) -> Write:
    """Return a writer that appends deduplicated events to ``target`` and quarantines rows with a null key column.

    Each batch is deduplicated against the target table, so duplicates are dropped however late they arrive.
    """

    def write_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        has_key = all_not_null(EVENT_KEY)
        if not metadata.items() <= quarantine.notes.items():
            quarantine.append(batch_df.filter(~has_key).hint("rebalance"), metadata)
        new_events_df = find_new_rows(
            target, batch_df.filter(has_key), {name: name for name in EVENT_KEY}
        )
        min_payload = F.min(F.struct(*_PAYLOAD_COLUMNS)).alias("copy")
        target.append(
            new_events_df.groupBy(*EVENT_KEY)
            .agg(min_payload)
            .select(*EVENT_KEY, "copy.*"),
            metadata,
        )

    return write_batch
