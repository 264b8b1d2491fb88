"""Table constraints: detect rows that violate them and enforce them on write."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    expr,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    StructField,
    StructType,
    TimestampNTZType,
)

from storymill import schemas

_INT_RANGE = (-(2**31), 2**31 - 1)
# Casts from these types silently truncate the fractional part or the time of day.
_TRUNCATABLE_TYPES = (FractionalType, TimestampNTZType)


def conform_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the schema's columns by name and cast them, then append the ``keep`` columns.

    A null key, overlong string or value that does not fit its type fails the job, regardless of ANSI mode.
    Nothing is truncated, including fractional parts and the trailing spaces that a ``VARCHAR`` would trim.
    """
    return df.select(*map(_checked_cast, schema, _source_types(df, schema)), *keep)


def violates_schema(df: DataFrame, schema: StructType) -> Column:
    """Return whether ``conform_to_schema`` would reject a row for any reason other than a null key."""
    conditions = (
        condition
        for checks in map(_violation_conditions, schema, _source_types(df, schema))
        for condition in checks
    )
    return expr(" OR ".join(f"({condition})" for condition in conditions)).eqNullSafe(
        True
    )


def violated_rules() -> Column:
    """Return the comma-separated names of the rules that a curated story violates, or '' if there are none."""
    return concat_ws(
        ",", *(when(is_violated, rule) for rule, is_violated, _ in _story_rules())
    )


def is_loadable() -> Column:
    """Return whether a curated story satisfies the stories table's constraints."""
    return violated_rules() == ""


def split_loadable(curated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split curated rows into loadable rows and rejected rows with a ``reason`` column."""
    return curated.where(is_loadable()), curated.where(~is_loadable()).withColumn(
        "reason", violated_rules()
    )


def find_violations(curated: DataFrame) -> DataFrame:
    """Return one row per record and violated rule, with the offending score or length."""
    violations = (
        when(
            is_violated,
            struct(lit(rule).alias("rule"), observed.cast("bigint").alias("observed")),
        )
        for rule, is_violated, observed in _story_rules()
    )
    return (
        curated.where(~is_loadable())
        .select(
            "record_no", "run_date", "id", inline(array_compact(array(*violations)))
        )
        .select("record_no", "rule", "run_date", "id", "observed")
        .distinct()
    )


def _story_rules() -> list[tuple[str, Column, Column]]:
    """Return each rule's name, violation condition and value to report."""
    score = col("score")
    by_length = length("by")
    domain_length = length("domain")
    return [
        ("null_id", col("id").isNull(), lit(None)),
        ("score_range", ~score.between(*_INT_RANGE), score),
        ("by_length", by_length > schemas.MAX_NAME_LENGTH, by_length),
        ("domain_length", domain_length > schemas.MAX_NAME_LENGTH, domain_length),
    ]


def _checked_cast(field: StructField, given_type: DataType) -> Column:
    checks = _violation_conditions(field, given_type)
    if field.metadata.get(schemas.IS_KEY):
        checks[f"`{field.name}` IS NULL"] = "is null"
    error_clauses = " ".join(
        f"WHEN {condition} THEN raise_error('{field.name} {reason}')"
        for condition, reason in checks.items()
    )
    return expr(f"CASE {error_clauses} ELSE {_try_cast_sql(field)} END").alias(
        field.name, metadata=field.metadata
    )


def _violation_conditions(field: StructField, given_type: DataType) -> dict[str, str]:
    """Map each SQL condition that makes a source value invalid for the field to its error message."""
    source_sql = f"`{field.name}`"
    cast_sql = _try_cast_sql(field)
    cast_error = f"does not fit {field.dataType.simpleString()}"
    checks = {f"{source_sql} IS NOT NULL AND {cast_sql} IS NULL": cast_error}
    if given_type != field.dataType and isinstance(given_type, _TRUNCATABLE_TYPES):
        checks[f"{source_sql} <> {cast_sql}"] = cast_error
    if max_length := field.metadata.get(schemas.MAX_LENGTH):
        checks[f"length({cast_sql}) > {max_length}"] = (
            f"has over {max_length} characters"
        )
    return checks


def _try_cast_sql(field: StructField) -> str:
    return f"try_cast(`{field.name}` AS {field.dataType.simpleString()})"


def _source_types(df: DataFrame, schema: StructType) -> list[DataType]:
    return [field.dataType for field in df.select(schema.names).schema]
