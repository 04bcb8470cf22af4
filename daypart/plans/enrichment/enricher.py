"""Enrichment logic shared by all batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypart import schemas
from daypart.functions.clock import is_known_zone, local_time
from daypart.operators.frames import with_columns_evaluated_once
from daypart.operators.salting import Sampler, sample_rows
from daypart.plans.enrichment.time_of_day import with_time_of_day
from daypart.plans.geo.lookup import IpGeolocator
from daypart.plans.logs.views import logs_v2
from daypart.sources.inputs import InputTables

# The only event columns that enrichment reads.
EVENT_COLUMNS = ("ip_address", *schemas.EVENT_KEY)


class Enricher:
    """Transforms log events into rows of the enriched table, using the IP ranges and the time-of-day lookup.

    An event produces one row for each range that contains its address and has a known time zone. Events with no
    such range or no timestamp are dropped; ``drops.find_dropped_events`` lists them.
    """

    def __init__(self, ranges: DataFrame, time_of_day: DataFrame):
        self._locator = IpGeolocator(ranges.filter(is_known_zone("timezone")))
        self._time_of_day = time_of_day

    @classmethod
    def from_inputs(cls, inputs: InputTables) -> "Enricher":
        return cls(inputs["ip_locations"], inputs["time_of_day_lu"])

    def enrich(
        self, events: DataFrame, keep: Sequence[str] = (), sample: Sampler | None = None
    ) -> DataFrame:
        """Enrich typed events, such as landed rows. The columns in ``keep`` come first in the result.

        ``sample`` is passed on to ``IpGeolocator.locate``.
        """
        located = self._locator.locate(events.select(*keep, *EVENT_COLUMNS), sample)
        located = with_columns_evaluated_once(
            located, game_event_ltz=local_time("datetime_iso8601", "timezone")
        )
        return (
            with_time_of_day(located, self._time_of_day, "game_event_ltz")
            .withColumn("dow_name", F.dayname("game_event_ltz"))
            .withColumnsRenamed(
                {**schemas.BUSINESS_NAMES, "timezone": "gamer_ltz_name"}
            )
            .select(*keep, *schemas.ENRICHED.names)
        )

    def enrich_raw(self, raw: DataFrame) -> DataFrame:
        """Enrich the version 2 records of a raw table."""
        return self.enrich(logs_v2(raw), sample=lambda: logs_v2(sample_rows(raw)))
