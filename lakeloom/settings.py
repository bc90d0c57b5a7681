"""Configuration for an entity's source, transformations and target.

All classes are plain dataclasses, so the same settings can be defined in Python or parsed from JSON with
:func:`read_settings`.
"""

from __future__ import annotations

import dataclasses
import encodings
import json
import types
import typing
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from lakeloom.errors import SettingsError


def _require(condition: object, message: str) -> None:
    if not condition:
        raise SettingsError(message)


def _require_one_of(name: str, value: str, *allowed: str) -> None:
    _require(value in allowed, f"{name} is one of {', '.join(allowed)}, not {value!r}")


@dataclass(frozen=True)
class FileFormat:
    """File format and reader options.

    ``escape`` is the escape character inside quoted fields; by default, quotes are escaped by doubling them.
    If ``member_pattern`` is set, the file is a zip archive and members whose base name matches are parsed as ``kind``.
    ``cell_types`` maps each workbook column to the type of its numeric cells: number, integer, date or timestamp.
    ``check_header`` treats a file as corrupt if its header lacks a selected column or has the wrong column count.
    A JSON file holds an array, either at the top level or under ``records_key``. ``numbered`` adds ``record_no``, each
    record's position in its file. ``splittable`` declares one record per line (or per element) and no preamble, which
    enables Spark's native readers. Delimited text is split across tasks regardless of this setting.
    """

    kind: str = "csv"
    header: bool = True
    delimiter: str = ","
    escape: str = '"'
    encoding: str = "utf-8"
    skip_rows: int = 0
    records_key: str | None = None
    row_tag: str | None = None
    sheet: str | None = None
    cell_types: Mapping[str, str] = field(default_factory=dict)
    member_pattern: str | None = None
    splittable: bool = False
    check_header: bool = True
    skip_damaged: bool = False
    numbered: bool = False

    def __post_init__(self) -> None:
        _require_one_of("A file kind", self.kind, "csv", "json", "xml", "xlsx")
        _require(
            len(self.delimiter) == len(self.escape) == 1,
            "Delimiter and escape are single characters",
        )
        _require(
            encodings.search_function(self.encoding.lower()),
            f"There is no encoding {self.encoding!r}",
        )
        _require(self.kind != "xml" or self.row_tag, "XML needs a row tag")
        for cell_type in self.cell_types.values():
            _require_one_of(
                "A cell type", cell_type, "number", "integer", "date", "timestamp"
            )
        _require(
            not self.numbered or self.kind in ("csv", "json"),
            "Only delimited text and JSON can be numbered",
        )
        needs_preprocessing = (
            self.kind == "xlsx"
            or self.member_pattern
            or self.skip_rows
            or self.records_key
        )
        _require(
            not (
                self.splittable
                and (needs_preprocessing or self.skip_damaged or self.numbered)
            ),
            "Workbooks, archives, preambles, envelopes, numbering and skipping damaged files rule out splittable",
        )


@dataclass(frozen=True)
class FileSource:
    """Source settings for files that a partner delivers to a drop folder.

    ``pattern`` is a regular expression for the file name without its extension, where ``{date}`` matches eight digits.
    ``markers`` sets which marker a file needs to be ready: ``none``, its ``own`` .ok file, or ``any`` .ok file with the
    same date. ``copy_as`` copies a load's single file to the landing layer under each of these names instead of its
    original name.
    """

    extension: str
    format: FileFormat = field(default_factory=FileFormat)
    folder: str = "inbound/{entity}"
    pattern: str = "{entity}_(?:[0-9]+_)?{date}"
    markers: str = "none"
    copy_as: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        _require_one_of("markers", self.markers, "none", "own", "any")
        _require(
            self.pattern.count("{date}") == 1,
            "A file pattern holds {date} exactly once",
        )


@dataclass(frozen=True)
class DatabaseSource:
    """Source settings for a database table or query, read through the named connection.

    An integer or date ``split_column`` enables a parallel read with ``partitions`` tasks. ``files`` is the number of
    landing files to write. ``look_back`` is a SQL expression, such as ``INTERVAL 3 DAYS``, subtracted from the offset
    of an incremental run to capture late commits. Re-reading the overlap produces duplicates, so it needs an upsert
    target.
    """

    connection: str
    table: str | None = None
    mode: str = "full"
    offset_column: str | None = None
    look_back: str | None = None
    query: str | None = None
    split_column: str | None = None
    partitions: int = 8
    files: int = 10

    def __post_init__(self) -> None:
        _require_one_of("A load mode", self.mode, "full", "incremental", "customized")
        _require(
            self.mode != "incremental" or self.offset_column,
            "Incremental mode needs an offset column",
        )
        _require(
            self.mode != "customized" or self.query, "Customized mode needs a query"
        )
        _require(
            self.mode == "customized" or self.table,
            "Full and incremental mode need a table",
        )


@dataclass(frozen=True)
class RequestWindow:
    """Half-open time range to request from an API, sent as the ``start_key`` and ``end_key`` parameters.

    The range starts at midnight ``first_day`` days after the run's UTC date, or at the ISO date ``history_start``, and
    ends at midnight ``end_day`` days after the run date. ``step_days`` splits it into intervals of that many days.
    """

    start_key: str
    end_key: str
    first_day: int = -3
    end_day: int = 3
    history_start: str | None = None
    step_days: int | None = None


@dataclass(frozen=True)
class RequestStyle:
    """Request parameter encoding: a GET ``query`` string, a ``json`` body, or a ``text`` body of prefixed JSON.

    The page number is sent as the ``page_key`` parameter and starts at ``first_page``.
    """

    kind: str = "json"
    body_prefix: str = ""
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    page_key: str = "pageNum"
    first_page: int = 1

    def __post_init__(self) -> None:
        _require_one_of("A request's kind", self.kind, "query", "json", "text")
        _require(
            self.kind == "text" or not self.body_prefix, "Only a text body has a prefix"
        )


@dataclass(frozen=True)
class RequestKeys:
    """Request fan-out: one listing per distinct value of a table column, sent as a string in ``parameter``."""

    table: str
    column: str
    parameter: str


@dataclass(frozen=True)
class ApiSource:
    """Source settings for a paginated API. An endpoint ending in ``*`` matches every endpoint with that prefix.

    Without a ``record_schema``, each record is stored in the raw layer as the variant column ``record``. Rules and
    target expressions can access its values with paths such as ``record:agent.name``.

    If ``url`` is set, the endpoints under it are fetched using the ``request`` style. Requests include ``parameters``,
    the page size (if ``page_size_key`` is set), the ``window``, and each ``per_key`` value in turn. Otherwise, the
    responses are fetched externally. In ``strict`` mode, the load fails if a listing is incomplete or if a fetched
    listing returns fewer records than its reported total.
    """

    endpoints: tuple[str, ...]
    record_schema: str | None = None
    records_key: str = "data"
    total_path: str = "paging.total"
    url: str | None = None
    request: RequestStyle = field(default_factory=RequestStyle)
    parameters: Mapping[str, Any] = field(default_factory=dict)
    page_size: int = 1000
    page_size_key: str | None = "pageSize"
    window: RequestWindow | None = None
    per_key: RequestKeys | None = None
    strict: bool = True

    def __post_init__(self) -> None:
        has_wildcard = any(name.endswith("*") for name in self.endpoints)
        _require(
            not (self.url and has_wildcard),
            "Endpoints that are pulled must be named in full",
        )


@dataclass(frozen=True)
class CrmObjectSource:
    """Source settings for a bulk extract of one CRM object. The entity's ``files`` setting describes its files.

    If ``fields`` is empty, every column in the file headers is loaded into the raw layer.
    """

    fields: tuple[str, ...] = ()
    stamp_field: str = "SystemModstamp"
    deletion_field: str | None = None
    origin: str = "crm"
    destination: str = "lake"

    def columns(self) -> tuple[str, ...]:
        """Return the lowercase names of the configured fields, modification timestamp and deletion flag.

        Raises ``SettingsError`` unless the extract goes from the CRM to the lake.
        """
        direction = f"from {self.origin} to {self.destination}"
        _require(
            direction == "from crm to lake",
            f"This extract goes {direction}, not from crm to lake",
        )
        names = filter(None, (*self.fields, self.stamp_field, self.deletion_field))
        return tuple(dict.fromkeys(name.lower() for name in names))


@dataclass(frozen=True)
class CustomFieldArray:
    """Path to a record's custom field array, and the field names of its elements."""

    path: str
    code: str = "field_code"
    content: str = "content"
    options: str = "option_list"
    option_key: str = "option_key"
    option_value: str = "option_value"


@dataclass(frozen=True)
class CustomField:
    """A column extracted from the custom field ``code``: its ``text``, its ``label`` or its keys as ``json``."""

    column: str
    code: str
    part: str = "text"

    def __post_init__(self) -> None:
        _require_one_of(
            "The part of a custom field", self.part, "text", "label", "json"
        )


@dataclass(frozen=True)
class FlattenSpec:
    """Settings for flattening a nested record into a wide row.

    ``columns`` lists the output columns in order. Each comes from a custom field, a dotted path in ``fields``, a
    constant or an entity rule, in increasing order of precedence, and falls back to the record's own column.
    """

    columns: tuple[str, ...]
    fields: Mapping[str, str] = field(default_factory=dict)
    custom_list: CustomFieldArray | None = None
    custom_fields: tuple[CustomField, ...] = ()
    constants: Mapping[str, str] = field(default_factory=dict)
    strip_punctuation: bool = False

    def __post_init__(self) -> None:
        distinct_names = {name.lower() for name in self.columns}
        _require(
            len(distinct_names) == len(self.columns),
            "Flat columns must differ in more than letter case",
        )
        _require(
            self.custom_list or not self.custom_fields,
            "Custom fields need the list that holds them",
        )


@dataclass(frozen=True)
class Rule:
    """A data quality rule that every row must satisfy. A rule that evaluates to null counts as a violation.

    Kinds: ``not_null``, ``not_empty``, ``pattern``, ``range`` (``low`` to ``high``, and ``pattern`` if given),
    ``allowed`` (``values``), ``type`` (a string castable to ``data_type``), ``unique`` (within a load; nulls
    pass) and ``sql`` (``condition``).
    """

    name: str
    kind: str
    column: str | None = None
    pattern: str | None = None
    low: float | None = None
    high: float | None = None
    values: tuple[str, ...] = ()
    data_type: str | None = None
    condition: str | None = None

    def __post_init__(self) -> None:
        requirements = {
            "not_null": True,
            "not_empty": True,
            "unique": True,
            "pattern": self.pattern,
            "range": self.low is not None or self.high is not None,
            "allowed": self.values,
            "type": self.data_type,
            "sql": self.condition,
        }
        _require_one_of("A rule kind", self.kind, *requirements)
        _require(
            requirements[self.kind] and (self.column or self.kind == "sql"),
            f"Rule {self.name} is incomplete",
        )


@dataclass(frozen=True)
class SortKey:
    """A sort key with nulls last. If ``data_type`` is set, strings are cast to it and failed casts sort as null."""

    column: str
    descending: bool = True
    data_type: str | None = None


@dataclass(frozen=True)
class ColumnMapping:
    """Mapping of a ``source`` column or ``derive`` expression to a target column, cast to ``data_type``.

    ``derive`` is a SQL expression, except that ``select X`` is treated as the string literal X.
    """

    target: str
    data_type: str = "string"
    source: str | None = None
    derive: str | None = None
    active: str = "Y"

    def __post_init__(self) -> None:
        _require(
            bool(self.source) != bool(self.derive),
            f"{self.target} needs either a source or a derivation",
        )

    @property
    def is_active(self) -> bool:
        return self.active.upper() == "Y"


@dataclass(frozen=True)
class Target:
    """Settings for an entity's target table in the warehouse.

    ``append`` deletes the rows matching ``cleanup`` (``true`` truncates the table), then adds the pending loads.
    ``upsert`` replaces the rows whose ``keys`` match an incoming row. ``replicate`` keeps the row with the highest
    ``version`` values for each key, regardless of load order. If that row matches the ``deleted`` condition, it is
    hidden from readers but retained as a tombstone so that older versions cannot reappear.

    Rows are transformed by ``mapping``, or cast to the ``columns`` schema (by name or through ``expressions``).
    Otherwise they are copied as strings, including their ``load_id`` unless ``keep_load_id`` is disabled.

    A run rewrites only the affected partitions. Without ``partition_by``, each partition holds one load or, for a
    table with keys, a range of about ``range_rows`` keys within one load.
    """

    schema: str
    table: str
    mode: str = "append"
    keys: tuple[str, ...] = ()
    columns: str | None = None
    expressions: Mapping[str, str] = field(default_factory=dict)
    mapping: tuple[ColumnMapping, ...] = ()
    audit_user: str | None = None
    cleanup: str | None = None
    latest_only: bool = False
    partition_by: str | None = None
    keep_load_id: bool = True
    range_rows: int = 2_000_000
    version: tuple[str, ...] = ()
    deleted: str | None = None

    def __post_init__(self) -> None:
        _require_one_of("A target's mode", self.mode, "append", "upsert", "replicate")
        _require(
            self.mode == "append" or self.keys,
            f"To {self.mode}, a target needs key columns",
        )
        _require(
            bool(self.version) == (self.mode == "replicate"),
            "A replica, and only a replica, has version columns",
        )
        _require(
            self.mode == "replicate" or not self.deleted,
            "Only a replica knows of deleted rows",
        )
        _require(
            not (self.columns and self.mapping),
            "A target takes a column list or a mapping, not both",
        )
        _require(
            self.mode == "append" or not self.cleanup, "Only an append takes a clean-up"
        )
        _require(self.range_rows > 0, "A key range has at least one row")

    @property
    def truncates(self) -> bool:
        return (self.cleanup or "").strip().lower() == "true"


@dataclass(frozen=True)
class Entity:
    """Pipeline settings for one table in the lake.

    The prefix of ``source_system`` before the first underscore selects the reader. ``source_columns`` are selected
    from the landing data and renamed, by position, to ``standard_columns``. ``merge_order`` determines which row is
    kept when deduplicating on ``primary_keys``. With ``soft_fail``, an empty load is logged instead of failing.
    """

    domain: str
    name: str
    source_system: str
    files: FileSource | None = None
    database: DatabaseSource | None = None
    api: ApiSource | None = None
    crm_object: CrmObjectSource | None = None
    flat: FlattenSpec | None = None
    source_columns: tuple[str, ...] = ()
    standard_columns: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()
    primary_keys: tuple[str, ...] = ()
    safe_hash_key: bool = False
    merge_order: tuple[SortKey, ...] = ()
    target: Target | None = None
    country: str = "CN"
    soft_fail: bool = False

    def __post_init__(self) -> None:
        is_schemaless_api = self.api and not self.api.record_schema
        _require(
            not (is_schemaless_api and self.flat),
            f"{self} needs a record schema to be flattened",
        )

    @property
    def system(self) -> str:
        return self.source_system.split("_")[0]

    def need(self, section: str) -> Any:
        """Return a required settings section, raising ``SettingsError`` if it is missing or empty."""
        value = getattr(self, section)
        _require(value, f"{self} has no settings for {section}")
        return value

    def __str__(self) -> str:
        return f"{self.domain}.{self.name}"


@dataclass(frozen=True)
class TargetField:
    """Type and constraints of a field in the target system. ``kind`` is text, digits, email or a SQL type."""

    name: str
    kind: str = "text"
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class OutboundJob:
    """Settings for exporting rows to an external system.

    ``query`` reads from the ``source`` system, with table names in braces. ``target`` is ``files``, ``bulk``, or
    ``sync`` (a bulk push of only the rows that the target system has not yet accepted). ``key`` is the field that
    identifies a record in a bulk target. With ``check_values``, nothing is pushed unless every row passes validation
    against ``fields``. ``batches_per_run`` is the target system's quota: a push that needs more batches pauses and
    resumes when it is rerun.
    """

    name: str
    batch_column: str = "batch_id"
    key: str | None = None
    fields: tuple[TargetField, ...] = ()
    max_file_bytes: int = 96_000_000
    concurrency: int = 8
    batch_rows: int = 10_000
    batches_per_run: int | None = None
    active: bool = True
    domain: str = "outbound"
    query: str | None = None
    source: str = "warehouse"
    target: str = "files"
    check_values: bool = True


@dataclass(frozen=True)
class TableQuery:
    """A query whose result is written to ``table``. Input tables are named in braces: ``SELECT * FROM {orders}``."""

    table: str
    query: str
    write_mode: str = "overwrite"


def _from_json(value: Any, type_hint: Any) -> Any:
    if value is None:
        return None
    if isinstance(type_hint, types.UnionType):
        return _from_json(value, typing.get_args(type_hint)[0])
    if typing.get_origin(type_hint) is tuple:
        _require(isinstance(value, list), f"Expected a list, not {value!r}")
        return tuple(_from_json(item, typing.get_args(type_hint)[0]) for item in value)
    if dataclasses.is_dataclass(type_hint):
        field_types = typing.get_type_hints(type_hint)
        try:
            return type_hint(
                **{
                    key: _from_json(item, field_types.get(key))
                    for key, item in value.items()
                }
            )
        except TypeError as error:
            raise SettingsError(str(error)) from error
    _require(
        type_hint not in (bool, int, str) or isinstance(value, type_hint),
        f"{value!r} is not of type {type_hint}",
    )
    return value


def read_settings[Setting](text: str, config_cls: type[Setting]) -> tuple[Setting, ...]:
    """Parse a JSON array into entities, outbound jobs or queries. Keys must match the fields of ``config_cls``."""
    return _from_json(json.loads(text), tuple[config_cls, ...])


def read_entities(text: str) -> tuple[Entity, ...]:
    return read_settings(text, Entity)


def find_entity[Named: (Entity, OutboundJob)](
    entities: Iterable[Named], domain: str, name: str
) -> Named:
    """Return the entity or outbound job with the given domain and name. Exactly one must match."""
    matches = [
        entity for entity in entities if (entity.domain, entity.name) == (domain, name)
    ]
    _require(
        len(matches) == 1,
        f"Expected one entity {domain}.{name} in the settings, found {len(matches)}",
    )
    return matches[0]
