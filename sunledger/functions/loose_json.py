"""Parse semi-structured JSON with optional fields and inconsistent types using Spark's variant type.

A variant preserves distinctions that a typed `from_json` loses: 0 versus "0", and `{}` versus a missing object.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.session import configure

MIN_HTTP_ERROR_STATUS = 400

# Options for a lossless `to_json`/`from_json` round trip, including microsecond precision.
LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Generated randomly per process so that a payload cannot spoof the sentinel.
_END_SENTINEL = secrets.token_hex(8)
_DECIMAL_PATTERN = r"\A\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*\z"
_FALSY_JSON = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def parse_json_objects(df: DataFrame, json_columns: Mapping[str, Column]) -> DataFrame:
    """Add a variant column per entry in `json_columns`, null unless the string is exactly one valid JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the string is wrapped
    in an array with a sentinel, which must parse as the second element. The array is computed in a
    separate projection so that it is parsed only once.
    """
    configure(df.sparkSession)

    def parse_with_sentinel(text: Column) -> Column:
        array_json = F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
        return F.when(
            F.ltrim(text, F.lit(" \t\r\n")).startswith("{"),
            F.try_parse_json(array_json),
        )

    def extract_object(name: str) -> Column:
        is_single_value = F.try_variant_get(name, "$[1]", "string") == _END_SENTINEL
        return F.when(is_single_value, F.try_variant_get(name, "$[0]", "variant"))

    wrapped_df = df.withColumns(
        {name: parse_with_sentinel(text) for name, text in json_columns.items()}
    )
    return wrapped_df.withColumns({name: extract_object(name) for name in json_columns})


def is_http_success(status: Column) -> Column:
    """Return whether an HTTP status is below the error range. A null status means a timeout and returns false."""
    return F.coalesce(status < MIN_HTTP_ERROR_STATUS, F.lit(False))


def get_variant(document: Column | str, path: str) -> Column:
    """Extract the variant at a dotted path, or null if the path does not exist."""
    return F.try_variant_get(document, f"$.{path}", "variant")


def get_string(document: Column | str, path: str) -> Column:
    """Extract the value at a dotted path as an unquoted string, or null if it is missing or JSON null."""
    return F.try_variant_get(document, f"$.{path}", "string")


def get_array(document: Column | str, path: str) -> Column:
    """Extract the JSON array at a dotted path as an array of variants, or null for any other type."""
    return F.try_variant_get(document, f"$.{path}", "array<variant>")


def variant_to_map(value: Column | str) -> Column:
    """Convert a JSON object to a map of variants, or null for any other type."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def to_number(text: Column | str) -> Column:
    """Parse a decimal string as a finite double, ignoring surrounding whitespace. Return null for anything else."""
    number = F.regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double")
    # `x % inf` is x if x is finite and NaN otherwise. Unlike a conditional, it evaluates `number` only once.
    return F.nanvl(number % float("inf"), F.lit(None))


def get_number(document: Column | str, path: str) -> Column:
    """Extract the finite number or numeric string at a dotted path as a double, or null for anything else."""
    return to_number(get_string(document, path))


def is_present(value: Column) -> Column:
    """Return whether a variant is neither missing nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def is_truthy(value: Column) -> Column:
    """Return whether a variant is truthy, i.e. not missing, null, false, numeric 0 or empty."""
    return F.coalesce(~F.to_json(value).isin(*_FALSY_JSON), F.lit(False))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type name: "object", "array", "string", "number", "boolean" or "null"."""
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_mapping = F.expr(
        "map('OBJECT', 'object', 'ARRAY', 'array', 'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')"
    )
    return F.coalesce(F.try_element_at(type_mapping, spark_type), F.lit("number"))
