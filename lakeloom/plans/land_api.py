"""Landing of API responses. Records landed unflattened need not be fetched again when a flatten spec changes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import ExitStack
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.context import utc_now
from lakeloom.errors import IncompleteListingError, SettingsError
from lakeloom.functions.arrays import prevent_filter_pushdown
from lakeloom.functions.casts import parse_time
from lakeloom.functions.times import time_literal
from lakeloom.functions.urls import strip_query_string
from lakeloom.lake import storage
from lakeloom.lake.layout import Lake
from lakeloom.operators.flatten import EntityRule, flatten_entity
from lakeloom.operators.joins import anti_join
from lakeloom.operators.periods import HistoryRange, backfill_slices
from lakeloom.plans.run_log import logged_stage
from lakeloom.session import create_empty_df, materialize
from lakeloom.settings import Entity
from lakeloom.sinks.layers import (
    WriteResult,
    replace_json_partitions,
    write_json_chunks,
)
from lakeloom.sources.api import (
    build_page_stats,
    explode_json_records,
    matches_endpoint,
    resolve_listings,
    whole_record,
    with_entity,
)
from lakeloom.sources.loads import load_folder

# An (entity name, load ID) pair.
EntityLoad = tuple[str, str]

_LANDED_SCHEMA = """
    listing_id bigint, response_id bigint, endpoint string, url string, page_num int, record_pos int, record string,
    load_id string, entity string"""


def _get_domain(entities: Sequence[Entity]) -> str:
    domain, *other_domains = {entity.domain for entity in entities}
    if other_domains:
        raise SettingsError("Listings are landed one domain at a time")
    return domain


def read_landed_json(lake: Lake, domain: str, loads: Iterable[EntityLoad]) -> DataFrame:
    """Read landed records as JSON strings with their ``file_path``, listing only the folders of the given loads."""
    candidate_folders = (
        load_folder(lake.landed_records(domain, name), load_id)
        for name, load_id in loads
    )
    if not (folders := list(filter(storage.exists, candidate_folders))):
        return create_empty_df(lake.spark, f"{_LANDED_SCHEMA}, file_path string")
    reader = lake.spark.read.option("basePath", lake.landed_records(domain))
    return reader.json(folders, _LANDED_SCHEMA).select("*", "_metadata.file_path")


def _build_load_filter(loads: Sequence[EntityLoad]) -> Column:
    pushdown_filter = F.col("load_id").isin({load_id for _, load_id in loads})
    return pushdown_filter & F.concat_ws("/", "entity", "load_id").isin(
        ["/".join(load) for load in loads]
    )


def _replace_loads(
    lake: Lake,
    entities: Sequence[Entity],
    responses: DataFrame,
    loads: Sequence[EntityLoad],
    retained_df: DataFrame | None,
) -> Counter[EntityLoad]:
    """Overwrite the given loads with the records from ``responses`` plus any in ``retained_df``."""
    df = explode_json_records(
        with_entity(responses, entities).filter(_build_load_filter(loads)), entities
    )
    if retained_df is not None:
        df = df.union(retained_df.select(df.columns))
    folder = lake.landed_records(_get_domain(entities))
    return replace_json_partitions(
        df.hint("rebalance", "entity", "load_id"), folder, ["entity", "load_id"], loads
    )


def read_landed_records(
    lake: Lake, entity: Entity, load_ids: Iterable[str]
) -> DataFrame:
    """Read an entity's landed records, parsing ``record`` with its configured schema or, if unset, as a variant."""
    schema = entity.api.record_schema
    json_df = read_landed_json(
        lake, entity.domain, ((entity.name, load_id) for load_id in load_ids)
    )
    record = F.from_json("record", schema) if schema else whole_record(F.col("record"))
    return json_df.drop("entity", "file_path").withColumns(
        {"record": record, "feed": strip_query_string(F.col("url"))}
    )


def _compute_load_fingerprints(responses: DataFrame) -> dict[EntityLoad, str]:
    """Compute an order-independent fingerprint of each load's responses without reading the response bodies."""
    digest = F.sum(
        F.xxhash64("response_id", "http_status", "fetched_at").cast("decimal(38,0)")
    ).cast("string")
    return {
        row[:2]: row[2]
        for row in sorted(responses.groupBy("entity", "load_id").agg(digest).collect())
    }


def land_responses(
    lake: Lake, entities: Sequence[Entity], responses: DataFrame
) -> list[EntityLoad]:
    """Upsert the records of successful responses into their loads, and return all loads the responses belong to.

    A ledger stores each load's latest response fingerprint. A load is rewritten only if its fingerprint has changed,
    e.g. after a failed page was retried. Records from earlier responses that are not in ``responses`` are retained.
    """
    domain = _get_domain(entities)
    ledger = lake.ledger("landed_responses")
    responses = with_entity(responses, entities).filter(
        F.col("entity").isin([entity.name for entity in entities])
    )
    entries_by_load = (
        ledger.read().filter(F.col("domain") == domain).groupBy("entity", "load_id")
    )
    previous = {
        row[:2]: row[2]
        for row in entries_by_load.agg(F.max_by("fingerprint", "logged_at")).collect()
    }
    fingerprints = _compute_load_fingerprints(responses)
    if not (
        changed_loads := [
            load
            for load, fingerprint in fingerprints.items()
            if fingerprint != previous.get(load)
        ]
    ):
        return list(fingerprints)

    with ExitStack() as stack:
        row_counts = {}
        for name, loads in groupby(changed_loads, itemgetter(0)):
            row_counts[name] = stack.enter_context(
                logged_stage(lake, domain, name, "landing", map(itemgetter(1), loads))
            )
        retained_df = anti_join(
            read_landed_json(lake, domain, changed_loads), responses, ["response_id"]
        )
        for (name, load_id), row_count in _replace_loads(
            lake, entities, responses, changed_loads, retained_df
        ).items():
            row_counts[name][load_id] = row_count
    ledger.append(
        {
            "domain": domain,
            "entity": name,
            "load_id": load_id,
            "fingerprint": fingerprint,
            "logged_at": utc_now(),
        }
        for (name, load_id), fingerprint in fingerprints.items() - previous.items()
    )
    return list(fingerprints)


def land_flattened_records(
    lake: Lake, entity: Entity, records_df: DataFrame, *rules: EntityRule
) -> DataFrame:
    """Flatten records using the entity's spec, write them to this run's landing folder, and return the stored rows."""
    flattened_df = flatten_entity(records_df, entity.need("flat"), *rules)
    return write_json_chunks(flattened_df, lake.landing(entity, lake.run.load_id)).rows


def land_selected_responses(
    lake: Lake,
    entities: Sequence[Entity],
    responses: DataFrame,
    excluded_df: DataFrame,
    loads: Sequence[EntityLoad],
    retained_df: DataFrame | None = None,
) -> WriteResult[Counter[EntityLoad]]:
    """Overwrite the given loads with records from responses not in ``excluded_df``, plus any in ``retained_df``."""
    # Usually few responses are excluded. Materializing them gives Spark their size, so the anti-join can avoid
    # shuffling the response bodies.
    selected_df = responses.join(materialize(excluded_df), "response_id", "left_anti")
    row_counts = _replace_loads(lake, entities, selected_df, loads, retained_df)
    return WriteResult(read_landed_json(lake, _get_domain(entities), loads), row_counts)


def log_listings(lake: Lake, listings_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Log each listing's final state and its record count in ``landed_df``, and return the log entries.

    A second ledger gets one row per listing and file. For each load, rows with the latest ``logged_at`` are current.
    """
    audit_cols = {
        "run_id": F.lit(lake.run.run_id),
        "logged_at": time_literal(utc_now()),
    }
    counts_df = landed_df.groupBy("listing_id", "entity", "load_id", "file_path").agg(
        F.count("*").alias("row_count")
    )
    file_log_df = lake.ledger("listing_files").append_frame(
        counts_df.withColumns(audit_cols)
    )
    totals_df = file_log_df.groupBy("listing_id").agg(
        F.sum("row_count").alias("records_landed"), F.count("*").alias("file_count")
    )
    log_df = listings_df.join(totals_df, "listing_id", "left").fillna(
        0, ["records_landed", "file_count"]
    )
    return lake.ledger("listings").append_frame(log_df.withColumns(audit_cols))


def land_listings(
    lake: Lake, entities: Sequence[Entity], responses: DataFrame
) -> DataFrame:
    """Land the deduplicated pages of complete listings, skip failed listings, and return the listing log.

    Previously landed records of these listings are replaced; other listings in the same loads are retained.
    """
    listings_df, excluded_df = resolve_listings(build_page_stats(responses, entities))
    loads = (
        with_entity(responses, entities)
        .select("entity", "load_id")
        .distinct()
        .collect()
    )
    existing_df = read_landed_json(lake, _get_domain(entities), loads)
    retained_df = anti_join(existing_df, responses, ["listing_id"])
    return log_listings(
        lake,
        listings_df,
        land_selected_responses(
            lake, entities, responses, excluded_df, loads, retained_df
        ).rows,
    )


def land_prefetched_responses(
    lake: Lake, entity: Entity, responses: DataFrame, load_id: str
) -> None:
    """Land successful, externally fetched responses as one load, and log each listing's final state.

    If the entity is strict and a listing is incomplete, nothing is landed.
    """
    entity_df = responses.filter(matches_endpoint(entity.need("api"))).withColumn(
        "load_id", F.lit(load_id)
    )
    listings_df = materialize(
        resolve_listings(build_page_stats(entity_df, [entity])).listings
    )
    failures = entity.api.strict and listings_df.filter("state = 'failed'").count()
    if not failures:
        with logged_stage(
            lake, entity.domain, entity.name, "landing", [load_id]
        ) as row_counts:
            row_counts[load_id] = _replace_loads(
                lake, [entity], entity_df, [(entity.name, load_id)], None
            ).total()
    log_listings(
        lake,
        listings_df,
        read_landed_json(
            lake, entity.domain, [] if failures else [(entity.name, load_id)]
        ),
    )
    if failures:
        raise IncompleteListingError(
            f"{failures} listings of {entity} are incomplete; the listings ledger says which"
        )


def land_history(
    lake: Lake,
    entity: Entity,
    responses: DataFrame,
    history: HistoryRange,
    time_key: str,
) -> DataFrame:
    """Backfill a history range into this run's load, partitioned by slice, and return the stored records.

    Each record is assigned to the slice containing its ``time_key`` timestamp. The run log gets the total row count.
    """
    load_id = lake.run.load_id
    with logged_stage(
        lake, entity.domain, entity.name, "backfill", [load_id]
    ) as row_counts:
        df = explode_json_records(
            responses.filter(matches_endpoint(entity.need("api"))), [entity]
        )
        dated_df = df.withColumn(
            "moment",
            prevent_filter_pushdown(F.get_json_object("record", f"$.{time_key}")),
        )
        dated_df = dated_df.withColumn(
            "moment", prevent_filter_pushdown(parse_time(F.col("moment")))
        )
        sliced_df = dated_df.withColumn(
            "slice_no", history.slice_of(F.col("moment"))
        ).filter("slice_no IS NOT NULL")
        output_df = sliced_df.drop("entity", "moment").hint("rebalance", "slice_no")
        landed_df, row_counts[load_id] = write_json_chunks(
            output_df, lake.landing(entity, load_id), "slice_no"
        )
    return landed_df.withColumn(
        "record", F.from_json("record", entity.api.record_schema)
    )


def summarize_slices(
    landed_df: DataFrame, history: HistoryRange, id_key: str
) -> DataFrame:
    """Return the landed record count and distinct ID count for every slice in the range, including empty slices."""
    totals_df = landed_df.groupBy("slice_no").agg(
        F.count("*").alias("record_count"),
        F.count_distinct(F.col("record")[id_key]).alias("id_count"),
    )
    return (
        backfill_slices(landed_df.sparkSession, history)
        .join(totals_df, "slice_no", "left")
        .fillna(0)
        .drop("slice_no")
    )
