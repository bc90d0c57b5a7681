"""Read datasets partitioned by ``load_id``."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeloom.functions.text import quote_name, sql_text
from lakeloom.lake import storage
from lakeloom.session import create_empty_df

_PATH_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def read_parquet_or_empty(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet folder with the given schema, returning an empty DataFrame if nothing has been written yet."""
    storage.make_folder(folder)
    return spark.read.schema(schema).parquet(folder)


def load_folder(folder: str, load_id: str) -> str:
    """Return a load's partition path, escaping special characters the same way Spark does."""
    return f"{folder}/load_id=" + _PATH_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", load_id
    )


def _existing_load_folders(folder: str, load_ids: Collection[str]) -> list[str]:
    return list(
        filter(storage.exists, (load_folder(folder, load_id) for load_id in load_ids))
    )


def _read_column_metadata(folder: str) -> dict[str, dict]:
    return json.loads(storage.read_text(f"{folder}/_columns.json") or "{}")


def record_column_metadata(folder: str, schema: StructType) -> None:
    """Record a load's columns so that readers of other loads can discover them without opening its files."""
    existing = _read_column_metadata(folder)
    if (
        merged := existing
        | {field.name.lower(): field.jsonValue() for field in schema.toNullable()}
    ) != existing:
        storage.write_text(f"{folder}/_columns.json", json.dumps(merged))


def read_loads(
    spark: SparkSession, folder: str, schema: StructType, load_ids: Collection[str]
) -> DataFrame:
    """Read the requested loads, ignoring any that do not exist. Other partitions are not listed."""
    if folders := _existing_load_folders(folder, load_ids):
        return spark.read.schema(schema).option("basePath", folder).parquet(*folders)
    return create_empty_df(spark, schema.toNullable().toDDL())


def scan_parquet_merged(
    spark: SparkSession, folder: str, load_ids: Collection[str] | None = None
) -> DataFrame:
    """Read all loads, merging their schemas by column name. ``load_id`` remains a string.

    If ``load_ids`` is given, only those partitions are listed and read. Columns recorded only for other loads are null.
    """
    folders = _existing_load_folders(folder, load_ids or ()) or [folder]
    fields = (
        spark.read.parquet(*folders, mergeSchema=True).drop("load_id").schema.fields
    )
    present = {"load_id", *(field.name.lower() for field in fields)}
    missing = [
        StructField.fromJson(field)
        for name, field in _read_column_metadata(folder).items()
        if name not in present
    ]
    schema = StructType(fields + (missing if load_ids else [])).add(
        "load_id", StringType()
    )
    return scan_loads(
        spark.read.schema(schema).option("basePath", folder).parquet(*folders), load_ids
    )


def loads_condition(load_ids: Collection[str]) -> str:
    """Build a SQL predicate that matches the given load IDs."""
    return f"load_id IN ({', '.join(map(sql_text, load_ids))})" if load_ids else "false"


def scan_loads(
    df: DataFrame,
    load_ids: Collection[str] | None = None,
    after: str | None = None,
    through: str | None = None,
) -> DataFrame:
    """Filter to the given load IDs or load ID range. Other partitions are pruned."""
    load_id = F.col("load_id")
    if load_ids is not None:
        df = df.filter(loads_condition(load_ids))
    if after is not None:
        df = df.filter(load_id > after)
    if through is not None:
        df = df.filter(load_id <= through)
    return df


def scan_external_table(
    spark: SparkSession, table_name: str, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Register a folder of loads as an external table of string columns if needed, and discover new partitions."""
    columns_ddl = ", ".join(
        f"{quote_name(column)} string"
        for column in dict.fromkeys([*columns, "load_id"])
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) USING parquet "
        f"PARTITIONED BY (load_id) LOCATION {sql_text(folder)}"
    )
    spark.catalog.recoverPartitions(table_name)
    return spark.table(table_name)
