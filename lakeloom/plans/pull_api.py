"""Ingest data from configured API endpoints into the landing layer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import suppress
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.context import RunContext, check_load_id
from lakeloom.errors import IncompleteListingError, SettingsError
from lakeloom.lake.layout import Lake
from lakeloom.operators.periods import HistoryRange, midnight
from lakeloom.operators.shaping import select_ordered, stringify_columns
from lakeloom.plans.land_api import land_selected_responses, log_listings
from lakeloom.plans.run_log import logged_stage
from lakeloom.session import materialize
from lakeloom.settings import Entity, RequestKeys, RequestWindow
from lakeloom.sources.api import normalized_page_number, resolve_listings
from lakeloom.sources.api_client import ApiClient, Listing
from lakeloom.sources.api_source import scan_paged_api

# Each key needs its own listing, and listings are planned on the driver, like the files of a table scan.
MAX_REQUEST_KEYS = 1_000_000


def _build_time_windows(
    window: RequestWindow | None, run: RunContext
) -> list[tuple[datetime | None, datetime | None]]:
    if window is None:
        return [(None, None)]
    start = midnight(run.utc_date, window.first_day)
    if window.history_start:
        start = datetime.fromisoformat(window.history_start)
    step = None if window.step_days is None else timedelta(days=window.step_days)
    return HistoryRange(start, midnight(run.utc_date, window.end_day), step).slices()


def _collect_request_keys(
    key_config: RequestKeys | None, tables: Mapping[str, DataFrame]
) -> list[str | None]:
    if key_config is None:
        return [None]
    if key_config.table not in tables:
        raise SettingsError(
            f"There is no table {key_config.table} to take the requests' {key_config.parameter} from"
        )
    keys_df = stringify_columns(
        select_ordered(tables[key_config.table], [key_config.column])
    )
    keys = keys_df.dropna().distinct().take(MAX_REQUEST_KEYS + 1)
    if len(keys) > MAX_REQUEST_KEYS:
        raise SettingsError(
            f"{key_config.table} has more than {MAX_REQUEST_KEYS} keys; pull it in parts, each as its own load"
        )
    return sorted(key for (key,) in keys)


def plan_listings(
    entities: Sequence[Entity], run: RunContext, tables: Mapping[str, DataFrame]
) -> list[Listing]:
    """Build a listing for each combination of endpoint, key and time window configured for the entities."""
    if missing_url := [
        str(entity) for entity in entities if not entity.need("api").url
    ]:
        raise SettingsError(f"There is no url to pull {', '.join(missing_url)} from")
    keys = {
        config: _collect_request_keys(config, tables)
        for config in {entity.api.per_key for entity in entities}
    }
    return [
        Listing(entity.name, entity.api, endpoint, key, *window)
        for entity in entities
        for endpoint in dict.fromkeys(entity.api.endpoints)
        for key, window in product(
            keys[entity.api.per_key], _build_time_windows(entity.api.window, run)
        )
    ]


def pull_entities(
    lake: Lake,
    entities: Sequence[Entity],
    client: ApiClient,
    load_id: str,
    tables: Mapping[str, DataFrame] | None = None,
    where: Column | str = "true",
) -> DataFrame:
    """Fetch the entities' listings, land the records under ``load_id``, and return the listing log.

    ``tables`` supplies the request keys. ``where`` filters listings by ``endpoint``, ``listing_key``, ``window_start``
    or ``window_end``, for example for a partial backfill. Listings that do not match are never requested.

    Rerunning a load overwrites it. An entity lands nothing and is logged as failed if a page cannot be fetched, or if
    it is strict and a listing returns fewer records than its total. The error is raised after the other entities land.
    """
    listings = plan_listings(entities, lake.run, tables or {})
    load_id_col = F.lit(check_load_id(load_id))
    responses_df = scan_paged_api(lake.spark, listings, client, where).withColumn(
        "load_id", load_id_col
    )
    listings_df, surplus_df = resolve_listings(
        responses_df.withColumn("page_num", normalized_page_number(entities)),
        client.max_attempts,
    )

    is_rejected = F.col("is_short") & F.col("entity").isin(
        [entity.name for entity in entities if entity.api.strict]
    )
    listings_df = listings_df.join(
        responses_df.select("listing_id", "parameters").distinct(), "listing_id"
    )
    listings_df = materialize(
        listings_df.withColumn(
            "state", F.when(is_rejected, "failed").otherwise(F.col("state"))
        )
    )
    entity_stats = (
        listings_df.groupBy("entity")
        .agg(F.expr("bool_or(state = 'failed')"), F.sum("records_taken"))
        .collect()
    )
    failed_entities = {name for name, has_failed, _ in entity_stats if has_failed}

    loads = [
        (entity.name, load_id)
        for entity in entities
        if entity.name not in failed_entities
    ]
    stored, landed_counts = land_selected_responses(
        lake, entities, responses_df, surplus_df, loads
    )
    failed_entities |= {
        name
        for name, _, expected in entity_stats
        if landed_counts[name, load_id] != expected
    }
    log_df = log_listings(lake, listings_df, stored)
    for entity in entities:
        stage = logged_stage(lake, entity.domain, entity.name, "landing", [load_id])
        with suppress(IncompleteListingError), stage as counts:
            if entity.name in failed_entities:
                raise IncompleteListingError(
                    "A page stayed unanswered or unreadable, or a listing ended short"
                )
            counts[load_id] = landed_counts[entity.name, load_id]
    if failed_entities:
        raise IncompleteListingError(
            f"Listings of {', '.join(sorted(failed_entities))} stayed incomplete; see their ledger"
        )
    return log_df
