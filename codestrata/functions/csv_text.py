"""Parse and format CSV text in a string column.

Spark's ``from_csv`` reads one record per value, while reports and extracts are whole files with multiline quoted
fields. A quote is only special at the start of a field, embedded quotes are doubled, and backslashes are literal.
The patterns never backtrack, so fields can be of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"[^"]*(?:""[^"]*)*+"?'
_FIELD = rf"(?:{_QUOTED})?+[^,]*"
_RECORD = rf'(?:[^"\r\n]+|(?<![^,\n]){_QUOTED}|"|\r(?!\n))++'


def split_records(content: Column | str) -> Column:
    """Split CSV text into records, dropping LF or CRLF terminators and blank lines."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 0)


def split_raw_fields(record: Column | str) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"))


def unquote(field: Column) -> Column:
    """Unquote a field from :func:`split_raw_fields`. Any text after the closing quote is preserved."""
    unescaped = F.regexp_replace(F.substr(field, F.lit(2)), '(?s)"(?:(")|(.*))', "$1$2")
    return F.coalesce(F.when(F.startswith(field, F.lit('"')), unescaped), field)


def split_fields(record: Column | str) -> Column:
    """Split a record into unquoted field values."""
    return F.transform(split_raw_fields(record), unquote)


def join_fields(fields: list[Column | str]) -> Column:
    """Join string fields into a CSV record, quoting where needed. Null becomes an empty field."""

    def quote(field: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike(r'[",\r\n]'), quoted).otherwise(field)

    return F.array_join(F.transform(F.array(*fields), quote), ",", "")
