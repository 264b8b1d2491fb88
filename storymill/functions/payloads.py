"""Strict JSON parsing that returns either the complete value or null, never a partial result."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    forall,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    schema_of_variant,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, VariantType

from storymill.schemas import STRING, columns

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_END_SENTINEL = f"seal_{secrets.token_hex(8)}"

# Maps ``schema_of_variant`` prefixes to JSON type names. Any other type is a number.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}


def parse_json_strict(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as exactly one well-formed JSON value of ``data_type``, returning null otherwise.

    ``from_json`` ignores anything after the first value. To detect trailing content, the input is wrapped as the
    first entry of a map whose second and last key must be a random sentinel. Trailing content either adds entries
    or closes the map before the sentinel, and the input cannot forge the sentinel key.
    """
    envelope = from_json(
        concat(
            lit(f'{{"{_END_SENTINEL}":{{"value":'),
            text,
            lit(f',"{_END_SENTINEL}":null}}}}'),
        ),
        columns(**{_END_SENTINEL: MapType(STRING, data_type)}, malformed=STRING),
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "malformed"},
    )
    valid_envelopes = F.filter(
        array(envelope),
        lambda e: e["malformed"].isNull()
        & (map_keys(e[_END_SENTINEL]) == lit(["value", _END_SENTINEL])),
    )
    return get(valid_envelopes, 0)[_END_SENTINEL]["value"]


def parse_json_array(text: Column, element_type: DataType) -> Column:
    """Parse ``text`` as a JSON array of non-null ``element_type`` values, returning null otherwise."""
    parsed = array(parse_json_strict(text, ArrayType(element_type)))
    return get(
        F.filter(parsed, lambda elements: forall(elements, lambda e: e.isNotNull())), 0
    )


def infer_json_field_types(text: Column) -> Column:
    """Return ``(key, value)`` entries with each top-level field's name and SQL type; null if not a JSON object."""
    fields = parse_json_strict(text, MapType(STRING, VariantType()))
    return map_entries(
        transform_values(fields, lambda _, value: schema_of_variant(value))
    )


def json_type(sql_type: Column) -> Column:
    """Map a SQL type from :func:`infer_json_field_types` to its JSON type name."""
    type_cases = (
        when(sql_type.startswith(prefix), name) for prefix, name in _JSON_TYPES.items()
    )
    return coalesce(*type_cases, lit("number"))


def with_pushdown_barrier(parsed: Column) -> Column:
    """Return the value unchanged, but block predicate pushdown so that filtering on it does not parse it twice."""
    return explode(array(parsed))
