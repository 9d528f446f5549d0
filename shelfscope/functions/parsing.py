"""Strict parsers for JSON bodies, CSV records and prices held in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.schemas import MONEY

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_CSV_FIELD = rf',(?:"({_QUOTED_TEXT})"?)?([^,]*+)'
_CSV_RECORD_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?[^,\r\n]*+'
_CSV_RECORD = rf"(?=[^\r\n]){_CSV_RECORD_FIELD}(?:,{_CSV_RECORD_FIELD})*+"
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\r]*+'
_CLOSED_LINE = rf"\A{_CLOSED_FIELD}(?:[,\r]{_CLOSED_FIELD})*+\z"
_PLAIN_DECIMAL = r"\A[+-]?([0-9]{1,8}(\.[0-9]*)?|\.[0-9]+)\z"


def parse_json_object(body: Column, fields_ddl: str) -> Column:
    """Parse the fields in ``fields_ddl``; return null unless the body is one complete JSON object.

    On its own `from_json` ignores anything after the first value and returns partial results for
    truncated input. The body is therefore wrapped in two sentinels containing its hash, which it
    cannot forge. A body that fails only on a type mismatch is reparsed as a variant and cast field
    by field; values that cannot be cast become null.
    """
    body_hash = F.xxhash64(body)
    sentinel = F.concat(F.lit('{"_seal":'), body_hash.cast("string"), F.lit("}"))
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        body,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    items_schema = f"array<struct<{fields_ddl}, _seal bigint>>"

    def extract_payload(items: Column) -> Column:
        first, payload, last = (F.get(items, index) for index in range(3))
        is_intact = (
            (F.size(items) == 3)
            & (first["_seal"] == last["_seal"])
            & (last["_seal"] == body_hash)
        )
        return F.when(is_intact, payload)

    def get_valid_items(parsed: Column) -> Column:
        return F.when(parsed["malformed"].isNull(), parsed["items"])

    # Each lambda binds a parsed value to a variable, so that it is not reparsed on each use.
    strict_result = F.from_json(
        wrapped, f"items {items_schema}, malformed string", _STRICT_JSON_OPTIONS
    )
    lenient_items = F.try_variant_get(
        F.try_parse_json(wrapped), "$.items", items_schema
    )
    parsed = F.coalesce(
        F.get(F.transform(F.array(strict_result), get_valid_items), 0), lenient_items
    )
    unwrapped = F.transform(F.array(parsed), extract_payload)
    return F.get(F.transform(unwrapped, lambda item: item.dropFields("_seal")), 0)


def csv_fields(record: Column | str) -> Column:
    """Split a CSV record with any number of fields into an array, without trimming them."""
    padded = F.concat(F.lit(","), record)
    return F.zip_with(
        F.regexp_extract_all(padded, F.lit(_CSV_FIELD), 1),
        F.regexp_extract_all(padded, F.lit(_CSV_FIELD), 2),
        lambda quoted, unquoted: F.concat(
            F.replace(quoted, F.lit('""'), F.lit('"')), unquoted
        ),
    )


def split_csv_records(text: Column | str) -> Column:
    """Split CSV text into non-empty records. A line break inside quotes does not end a record."""
    return F.regexp_extract_all(text, F.lit(_CSV_RECORD), 0)


def ends_in_quotes(line: Column, begins_in_quotes: bool) -> Column:
    """Return whether a CSV line ends inside an unclosed quoted field."""
    return ~F.concat(F.lit('"' * begins_in_quotes), line).rlike(_CLOSED_LINE)


def try_parse_money(text: Column) -> Column:
    """Parse a plain decimal number, rounded to cents; return null for other formats or on overflow."""
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(MONEY))
