"""Parse paginated API responses and extract their records.

A responses DataFrame has one row per attempt: ``response_id``, ``listing_id``, ``load_id``, ``endpoint``, ``url``,
``page_num``, ``http_status`` and ``body``, plus the requesting ``entity`` if known. A response is valid if its
status is 200 and its body is well-formed JSON containing the record array.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.json_text import parse_json_records
from lakeloom.functions.text import sql_text
from lakeloom.functions.urls import strip_query_string
from lakeloom.operators.joins import join_lookup
from lakeloom.operators.ranking import top_n_per_key, add_running_totals
from lakeloom.session import materialize
from lakeloom.settings import ApiSource, Entity

MAX_ATTEMPTS = 10
# Fallback entity for records from endpoints that match no configured entity.
UNASSIGNED_ENTITY = Entity("", "unassigned", "api", api=ApiSource(("*",)))

_PAGES_PER_BLOCK = 1000


def _endpoint_match_sql(api: ApiSource) -> str:
    return " OR ".join(
        (
            f"startswith(endpoint, {sql_text(pattern[:-1])})"
            if pattern.endswith("*")
            else f"endpoint = {sql_text(pattern)}"
        )
        for pattern in api.endpoints
    )


def matches_endpoint(api: ApiSource) -> Column:
    """Return whether a response comes from one of the source's endpoints."""
    return F.expr(_endpoint_match_sql(api))


def page_records(api: ApiSource, record_type: str = "string") -> Column:
    """Parse a response's record array, as JSON strings by default. Return null for invalid responses."""
    return F.when(
        F.col("http_status") == 200,
        parse_json_records(F.col("body"), record_type, api.records_key),
    )


def stated_total(api: ApiSource) -> Column:
    return F.get_json_object("body", f"$.{api.total_path}")


def with_entity(responses_df: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Add the ``entity`` column if it is missing, using the first entity that matches each response's endpoint."""
    if "entity" in responses_df.columns:
        return responses_df
    cases = (
        f"WHEN {_endpoint_match_sql(entity.api)} THEN {sql_text(entity.name)}"
        for entity in (*entities, UNASSIGNED_ENTITY)
    )
    return responses_df.withColumn("entity", F.expr(f"CASE {' '.join(cases)} END"))


def _value_by_envelope(
    entities: Sequence[Entity], build_expr: Callable[[ApiSource], Column]
) -> Column:
    """Apply ``build_expr`` for each response's entity. Entities with the same envelope format share one expression."""
    groups = defaultdict(list)
    for entity in (*entities, UNASSIGNED_ENTITY):
        groups[entity.api.records_key, entity.api.total_path].append(entity)
    cases = (
        F.when(
            F.col("entity").isin([member.name for member in group]),
            build_expr(group[0].api),
        )
        for group in groups.values()
    )
    return F.coalesce(*cases)


def normalized_page_number(entities: Sequence[Entity]) -> Column:
    """Return a response's 1-based page number, regardless of where its entity's API starts numbering."""
    first_pages = (
        F.when(F.col("entity") == entity.name, entity.api.request.first_page)
        for entity in entities
    )
    return F.col("page_num") - F.coalesce(*first_pages, F.lit(1)) + 1


def explode_json_records(
    responses_df: DataFrame, entities: Sequence[Entity]
) -> DataFrame:
    """Explode responses into one row per raw JSON ``record``, with its 1-based ``record_pos`` and lineage columns."""
    lineage_columns = (
        "entity",
        "load_id",
        "listing_id",
        "response_id",
        "endpoint",
        "url",
        "page_num",
    )
    records = F.posexplode(_value_by_envelope(entities, page_records)).alias(
        "record_pos", "record"
    )
    return (
        with_entity(responses_df, entities)
        .select(*lineage_columns, records)
        .withColumn("record_pos", F.col("record_pos") + 1)
    )


def whole_record(text: Column) -> Column:
    """Parse a JSON record as a variant. Records that cannot be parsed, e.g. due to duplicate keys, stay strings."""
    return F.coalesce(F.try_parse_json(text), text.cast("variant"))


def unwrap_envelope(
    responses_df: DataFrame, api: ApiSource, record_schema: str | None = None
) -> DataFrame:
    """Return one row per record in the source's valid responses, without deduplicating.

    Each row has a ``record`` struct, ``response_id``, ``record_pos`` (1-based), ``load_id``, ``url``, ``feed`` (the
    URL without its query string) and ``stated_total``. Pass a narrower ``record_schema`` to skip parsing unused fields.
    If no schema is passed or configured, the record is a variant containing all fields.
    """
    schema = record_schema or api.record_schema
    records = (
        page_records(api, f"struct<{schema}>")
        if schema
        else F.transform(page_records(api), whole_record)
    )
    page_metadata = {
        "feed": strip_query_string(F.col("url")),
        "stated_total": stated_total(api),
    }
    return (
        responses_df.filter(matches_endpoint(api) & (F.col("http_status") == 200))
        .withColumns(page_metadata)
        .select(
            "response_id",
            "load_id",
            "url",
            *page_metadata,
            F.posexplode(records).alias("record_pos", "record"),
        )
        .withColumn("record_pos", F.col("record_pos") + 1)
    )


def build_page_stats(responses_df: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Materialize per-response stats, replacing the body with its ``records`` count (null if invalid) and ``total``."""
    stats_df = with_entity(responses_df, entities).select(
        "response_id",
        "listing_id",
        "load_id",
        "endpoint",
        "entity",
        normalized_page_number(entities).alias("page_num"),
        F.array_size(
            _value_by_envelope(
                entities, lambda api: page_records(api, "struct<unread int>")
            )
        ).alias("records"),
        _value_by_envelope(entities, stated_total).try_cast("bigint").alias("total"),
    )
    return materialize(stats_df)


class ListingResolution(NamedTuple):
    """The final state of each listing, and the ``response_id`` of each valid response that should not be landed."""

    listings: DataFrame
    surplus: DataFrame


def resolve_listings(
    stats_df: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> ListingResolution:
    """Determine from :func:`build_page_stats` the outcome of paginating each listing sequentially from page 1.

    Each page uses its first valid response within ``max_attempts``. A listing is ``complete`` at an empty page or
    once its record count reaches the page's reported total, and ``failed`` if a page is missing before that.
    ``is_short`` flags listings that ended at an empty page before reaching a reported total. All pages are evaluated
    at once: page n is reachable if it is the n-th valid page.
    """
    page_keys = ["listing_id", "page_num"]
    attempts_df = top_n_per_key(
        stats_df.filter("page_num >= 1"),
        page_keys,
        [F.asc("response_id")],
        max_attempts,
    )
    valid_pages_df = (
        attempts_df.filter("records IS NOT NULL")
        .groupBy(*page_keys)
        .agg(
            *(
                F.min_by(name, "response_id").alias(name)
                for name in ("response_id", "records", "total")
            )
        )
        .selectExpr("*", "1 AS pages", f"page_num DIV {_PAGES_PER_BLOCK} AS block")
    )
    running_totals = {"pages_taken": "pages", "records_taken": "records"}
    reachable_df = add_running_totals(
        valid_pages_df, ["listing_id"], "block", ["page_num"], running_totals
    ).filter("pages_taken = page_num")
    reachable_df = materialize(reachable_df)

    progress = F.struct("pages_taken", "records_taken", "records")
    outcomes_df = reachable_df.groupBy("listing_id").agg(
        F.min(F.when(F.expr("records = 0 OR records_taken >= total"), progress)).alias(
            "stop"
        ),
        F.max(progress).alias("furthest"),
        F.max("total").alias("promised"),
    )
    listings_df = (
        stats_df.groupBy("listing_id")
        .agg(
            *(F.min(name).alias(name) for name in ("entity", "load_id", "endpoint")),
            F.max("page_num").alias("last_asked"),
        )
        .join(outcomes_df, "listing_id", "left")
        .selectExpr(
            "listing_id",
            "entity",
            "load_id",
            "endpoint",
            "IF(stop IS NULL, 'failed', 'complete') AS state",
            "coalesce(stop.pages_taken, furthest.pages_taken, 0) AS pages_taken",
            "coalesce(stop.records_taken, furthest.records_taken, 0) AS records_taken",
            "(stop.records = 0 AND stop.records_taken < promised) IS TRUE AS is_short",
            "last_asked",
        )
    )
    last_pages_df = outcomes_df.selectExpr(
        "listing_id", "stop.pages_taken AS last_page"
    )
    accepted_df = join_lookup(
        reachable_df, last_pages_df, ["listing_id"], "inner"
    ).filter("page_num <= last_page")
    surplus_df = (
        stats_df.filter("records > 0")
        .select("response_id")
        .join(accepted_df, "response_id", "left_anti")
    )
    return ListingResolution(listings_df, surplus_df)
