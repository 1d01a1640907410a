"""Strict JSON parsing for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = f"""map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'corrupt',
    'maxStringLen', '{2**31 - 1}')"""


def parse_object(json_col: str, fields_ddl: str) -> Column:
    """Parse ``json_col`` into a struct with ``fields_ddl``; null unless it is exactly one object matching that schema.

    ``from_json`` alone returns partial results for a malformed object and ignores trailing content after a valid
    one. Wrapping the text in an envelope whose last field must also be parsed rejects both. Text that closes the
    envelope's array itself could pass that check, but then fails the check that it is valid as a field value.
    """
    envelope = f"""concat('{{"objects": [', {json_col}, '], "complete": true}}')"""
    envelope_schema = (
        f"objects array<struct<{fields_ddl}>>, complete boolean, corrupt string"
    )
    is_single_value = (
        f"""json_object_keys(concat('{{"value": ', {json_col}, '}}')) IS NOT NULL"""
    )
    is_valid = f"parsed -> parsed.complete AND parsed.corrupt IS NULL AND size(parsed.objects) = 1 AND {is_single_value}"
    return F.expr(
        f"get(flatten(filter(array(from_json({envelope}, '{envelope_schema}', {_STRICT_JSON_OPTIONS})), {is_valid}).objects), 0)"
    )


def is_string_or_null_sql(value: str) -> str:
    """Return a SQL predicate that checks whether a variant field is a JSON string, null or missing."""
    return f"coalesce(schema_of_variant({value}) IN ('STRING', 'VOID'), true)"
