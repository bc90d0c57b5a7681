"""Spark data source for paginated APIs, with one row per page request attempt.

Partitions are page ranges for one endpoint, key and window. Filters on those columns are pushed down, so excluded
pages are never requested. ``window_start >= a`` and ``window_end <= b`` become the request bounds: windows outside
them are pruned, and partially overlapping windows are narrowed.
"""

from __future__ import annotations

import json
import operator
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeloom.operators.shaping import union_feeds
from lakeloom.session import create_empty_df, materialize
from lakeloom.sources.api_client import ApiClient, Listing, PageRange

_LISTING_SCHEMA = """
    entity string, endpoint string, url string, listing_key string,
    window_start timestamp_ntz, window_end timestamp_ntz"""
RESPONSE_SCHEMA = f"""listing_id bigint, {_LISTING_SCHEMA}, parameters string,
    page_num int, attempt int, fetched_at timestamp_ntz, http_status int, body string, records int, total bigint"""

_LISTING_COLUMNS = _LISTING_SCHEMA.split()[::2]
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, choices: value in choices,
    datasource.StringStartsWith: str.startswith,
}
_WINDOW_BOUNDS = {
    datasource.GreaterThanOrEqual: "window_start",
    datasource.LessThanOrEqual: "window_end",
}

# Most listings fit in their first range. A failed task refetches at most its share of one wave.
PAGES_PER_RANGE = 16
# Cap each wave at a multiple of the pages already fetched, so that an inflated total cannot flood the API.
_GROWTH_PER_WAVE = 64
_RANGES_PER_TASK = 1024


def _narrow_window(listing: Listing, filters: Sequence[datasource.Filter]) -> Listing:
    """Narrow the listing's time window to any filter bounds that fall inside it."""
    for condition in filters if listing.window_start else ():
        column = _WINDOW_BOUNDS.get(type(condition))
        if (
            column
            and condition.attribute == (column,)
            and listing.window_start < condition.value < listing.window_end
        ):
            listing = listing._replace(**{column: condition.value})
    return listing


def _matches_filters(listing: Listing, filters: Sequence[datasource.Filter]) -> bool:
    values = (getattr(listing, condition.attribute[0]) for condition in filters)
    return all(
        value is not None and _COMPARISONS[type(condition)](value, condition.value)
        for value, condition in zip(values, filters)
    )


class PagedApiReader(datasource.DataSourceReader):
    """Reads page ranges, one per partition. Ranges share partitions when they exceed the client's concurrency."""

    def __init__(
        self, schema: StructType, client: ApiClient, ranges: Sequence[PageRange]
    ) -> None:
        self._schema = to_arrow_schema(schema)
        self._client = client
        self._ranges = ranges
        self._filters = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        for condition in filters:
            if (
                type(condition) in _COMPARISONS
                and condition.attribute[0] in _LISTING_COLUMNS
            ):
                self._filters.append(condition)
            else:
                yield condition

    def partitions(self) -> list[datasource.InputPartition]:
        # Preserve the original listing ID when the window is narrowed.
        matching_ranges = [
            (page_range.listing.listing_id, page_range._replace(listing=listing))
            for page_range in self._ranges
            if _matches_filters(
                listing := _narrow_window(page_range.listing, self._filters),
                self._filters,
            )
        ]
        num_tasks = max(1, min(self._client.concurrency, len(matching_ranges)))
        return [
            datasource.InputPartition(matching_ranges[task::num_tasks])
            for task in range(num_tasks)
        ]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        for listing_id, page_range in partition.value:
            listing_fields = {
                name: getattr(page_range.listing, name) for name in _LISTING_COLUMNS
            }
            listing_fields |= {
                "listing_id": listing_id,
                "parameters": json.dumps(page_range.listing.parameters),
            }
            attempts = [
                listing_fields | attempt._asdict()
                for attempt in self._client.walk(page_range)
            ]
            yield pa.RecordBatch.from_pylist(attempts, self._schema)


def read_pages(
    spark: SparkSession,
    client: ApiClient,
    ranges: Sequence[PageRange],
    where: Column | str = "true",
) -> DataFrame:
    """Return the responses for these page ranges, filtered by ``where``. Every Spark action calls the API again."""
    source_name = f"paged_api_{uuid.uuid4().hex}"

    # Options are strings exposed in plans and logs, so capture the transport and headers in a closure instead.
    class PagedApi(datasource.DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return RESPONSE_SCHEMA

        def reader(self, schema: StructType) -> PagedApiReader:
            return PagedApiReader(schema, client, ranges)

    # Spark rejects sources that implement filter pushdown unless this is enabled. Other sources are unaffected.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PagedApi)
    # Spark reuses the partitions from the last pushdown for all queries on a loaded DataFrame, which would drop rows
    # from queries with different filters. The nondeterministic filter blocks pushdown of any later filters.
    return (
        spark.read.format(source_name)
        .load()
        .where(where)
        .where(F.monotonically_increasing_id() >= 0)
    )


def _plan_remaining_ranges(
    responses_df: DataFrame, listings: Sequence[Listing]
) -> list[PageRange]:
    """Plan the next page ranges from reported totals, for listings whose pages so far are all valid and non-empty."""
    progress_df = responses_df.groupBy("listing_id").agg(
        F.count_if(F.col("attempt") == 1).alias("asked"),
        F.count_if(F.col("records") > 0).alias("filled"),
        F.sum("records").alias("taken"),
        F.max_by("total", F.struct("page_num", "attempt")).alias("total"),
    )
    listings_by_id = {listing.listing_id: listing for listing in listings}
    ranges = []
    for row in progress_df.where(
        "filled = asked AND (total IS NULL OR taken < total)"
    ).collect():
        estimated_pages = (
            2 * row.asked
            if row.total is None
            else -(-row.total * row.asked // row.taken)
        )
        end = min(estimated_pages, _GROWTH_PER_WAVE * row.asked)
        for offset in range(row.asked, end, PAGES_PER_RANGE):
            ranges.append(
                PageRange(
                    listings_by_id[row.listing_id],
                    offset,
                    min(PAGES_PER_RANGE, end - offset),
                )
            )
    return ranges


def scan_paged_api(
    spark: SparkSession,
    listings: Sequence[Listing],
    client: ApiClient,
    where: Column | str = "true",
) -> DataFrame:
    """Eagerly fetch all pages of the listings matching ``where``, and return every attempt with a ``response_id``.

    Pages are fetched in waves. The first reads the start of every listing. Later waves read the remaining ranges
    based on reported totals, so a long listing is distributed across tasks and no page is scheduled twice. Each wave
    is materialized before use, so a downstream failure does not trigger a refetch.
    """
    # Fail fast if the filter references non-listing columns, as it would hide pages needed to plan later waves.
    create_empty_df(spark, _LISTING_SCHEMA).where(where)
    wave_dfs = []
    pending_ranges = [PageRange(listing, 0, PAGES_PER_RANGE) for listing in listings]
    wave_size = client.concurrency * _RANGES_PER_TASK
    while pending_ranges or not wave_dfs:
        responses_df = read_pages(spark, client, pending_ranges[:wave_size], where)
        response_id = F.monotonically_increasing_id() + (
            len(wave_dfs) * client.concurrency << 33
        )
        wave_dfs.append(
            materialize(responses_df.withColumn("response_id", response_id))
        )
        pending_ranges = pending_ranges[wave_size:] or _plan_remaining_ranges(
            union_feeds(wave_dfs), listings
        )
    return union_feeds(wave_dfs)
