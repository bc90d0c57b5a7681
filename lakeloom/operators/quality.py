"""Data quality checks, export validation against a target schema, and column width profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.errors import SettingsError
from lakeloom.functions.arrays import prevent_filter_pushdown
from lakeloom.functions.casts import cast_model_text, cast_text, parse_decimal
from lakeloom.functions.text import empty_to_null, is_full_match, quote_name, sql_text
from lakeloom.operators.joins import join_lookup
from lakeloom.session import materialize
from lakeloom.settings import OutboundJob, Rule, TargetField

FIELD_PATTERNS = {"digits": "[0-9]+", "email": "[^@]+@[^@]+"}

# Warehouse widths are in bytes, three per character, up to 65,535. Short and empty columns get extra headroom.
DEFAULT_VARCHAR_WIDTH = 768
SHORT_VARCHAR_WIDTH = 384
SHORT_TEXT_THRESHOLD = 64
MAX_SIZED_TEXT_LENGTH = 21_844


def _build_rule_condition(rule: Rule) -> Column:
    if rule.kind == "sql":
        return F.expr(rule.condition)
    if rule.kind == "unique":
        return F.col(quote_name(f"_copies_{rule.name}")).isNull()
    text = F.col(quote_name(rule.column)).cast("string")
    if rule.kind == "not_null":
        return text.isNotNull()
    if rule.kind == "not_empty":
        return text != ""
    if rule.kind == "allowed":
        return text.isin(*rule.values)
    if rule.kind == "type":
        return cast_model_text(text, rule.data_type).isNotNull()
    is_valid = is_full_match(text, rule.pattern) if rule.pattern else F.lit(True)
    if rule.kind == "range":
        number = parse_decimal(text, "decimal(38,18)")
        if rule.low is not None:
            is_valid &= number >= F.lit(str(rule.low)).cast("decimal(38,18)")
        if rule.high is not None:
            is_valid &= number <= F.lit(str(rule.high)).cast("decimal(38,18)")
    return is_valid


def check_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``failed_rules``: the comma-separated names of the failed rules in order, or '' for a valid row."""
    checked = df
    for rule in rules:
        if rule.kind == "unique":
            # A window would send all rows of a hot key to one task. Duplicate keys are usually few, and
            # materializing them lets Spark see their size and broadcast them instead of shuffling the input.
            keys = [
                name
                for name in dict.fromkeys(["load_id", rule.column])
                if name in df.columns
            ]
            counts = (
                df.dropna(subset=keys).groupBy(*keys).agg(F.count("*").alias("_copies"))
            )
            duplicate_keys = counts.filter("_copies > 1").withColumnRenamed(
                "_copies", f"_copies_{rule.name}"
            )
            checked = join_lookup(checked, materialize(duplicate_keys), keys)
    failures = F.concat_ws(
        ",",
        *(
            F.when(~_build_rule_condition(rule).eqNullSafe(True), rule.name)
            for rule in rules
        ),
    )
    return checked.select(
        *map(quote_name, df.columns),
        prevent_filter_pushdown(failures).alias("failed_rules"),
    )


def split_valid_invalid(
    df: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows and invalid rows with their ``failed_rules``. Each row is in exactly one output."""
    checked = check_rules(df, rules)
    if not rules:
        # The optimizer cannot infer that no row fails, and would run a full scan to find out.
        return df, checked.filter("false")
    return checked.filter("failed_rules = ''").drop("failed_rules"), checked.filter(
        "failed_rules != ''"
    )


def count_rule_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each load and rule, count all rows, the rows that fail the rule, and the rows that fail only that rule."""
    outcomes = check_rules(df, rules).groupBy("load_id", "failed_rules").count()
    count = F.col("count")
    failed_rules = F.col("failed_rules")
    return (
        outcomes.withColumn("rule", F.explode(F.lit([rule.name for rule in rules])))
        .groupBy("load_id", "rule")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(
                F.when(F.find_in_set("rule", failed_rules) > 0, count).otherwise(0)
            ).alias("failed_rows"),
            F.sum(F.when(failed_rules == F.col("rule"), count).otherwise(0)).alias(
                "sole_failures"
            ),
        )
    )


def conform_export(df: DataFrame, job: OutboundJob, batch_id: str) -> DataFrame:
    """Add the batch ID and rename columns to match the target schema. Unknown columns raise ``SettingsError``."""
    df = df.withColumn(job.batch_column, F.lit(batch_id))
    return (
        df.toDF(
            *(field.name for field in resolve_target_fields(df.columns, job.fields))
        )
        if job.fields
        else df
    )


def resolve_target_fields(
    headers: Sequence[str], fields: Sequence[TargetField]
) -> list[TargetField]:
    """Return the target field for each header, matched case-insensitively."""
    fields_by_name = {field.name.lower(): field for field in fields}
    if unknown := [
        header for header in headers if header.lower() not in fields_by_name
    ]:
        raise SettingsError(f"The target does not know the headers {unknown}")
    return [fields_by_name[header.lower()] for header in headers]


def _build_field_checks(
    headers: Sequence[str], fields: Sequence[TargetField]
) -> Column:
    """Build an array with one entry per header and rule: a violation struct, or null if the check passes."""
    checks = []
    for header, field in zip(headers, resolve_target_fields(headers, fields)):
        text = empty_to_null(F.col(quote_name(header)).cast("string"))
        regex = FIELD_PATTERNS.get(field.kind)
        failure_conditions = {
            "required": text.isNull() & F.lit(field.required),
            "type": (
                ~is_full_match(text, regex)
                if regex
                else text.isNotNull() & cast_text(text, field.kind).isNull()
            ),
            "length": F.length(text) > F.lit(field.max_length),
        }
        for rule, condition in failure_conditions.items():
            error = F.struct(
                F.lit(field.name).alias("field_name"),
                F.lit(rule).alias("rule"),
                text.alias("bad_value"),
            )
            checks.append(F.when(condition, error))
    return F.array(*checks)


def validate_export(
    df: DataFrame, key: str, fields: Sequence[TargetField]
) -> DataFrame:
    """Return the ``bad_value`` for each ``key``, ``field_name`` and failed ``rule`` (required, type or length).

    Nulls and empty strings count as missing, which is a violation only for required fields.
    """
    checks = _build_field_checks([name for name in df.columns if name != key], fields)
    return (
        df.select(key, F.explode(checks).alias("finding"))
        .filter("finding IS NOT NULL")
        .select(key, "finding.*")
    )


def get_invalid_export_rows(df: DataFrame, fields: Sequence[TargetField]) -> DataFrame:
    """Return the rows that fail any :func:`validate_export` rule in any column."""
    return df.filter(
        F.exists(
            _build_field_checks(df.columns, fields), lambda error: error.isNotNull()
        )
    )


def profile_widths(df: DataFrame) -> DataFrame:
    """Compute each column's position, maximum value length and a ``varchar`` type that fits it, in a single pass."""
    column_stats_sql = ", ".join(
        f"named_struct('column_name', {sql_text(name)}, 'column_pos', {position}, "
        f"'max_length', max(length(CAST({quote_name(name)} AS string))))"
        for position, name in enumerate(df.columns, 1)
    )
    max_length = F.col("max_length")
    width = (
        F.when(max_length.isNull(), DEFAULT_VARCHAR_WIDTH)
        .when(max_length < SHORT_TEXT_THRESHOLD, SHORT_VARCHAR_WIDTH)
        .when(max_length <= MAX_SIZED_TEXT_LENGTH, max_length * 3)
    )
    return (
        df.selectExpr(f"array({column_stats_sql}) AS columns")
        .select(F.inline("columns"))
        .withColumn(
            "column_type",
            F.format_string(
                "varchar(%s)", F.coalesce(width.cast("string"), F.lit("max"))
            ),
        )
    )
