"""Wire format helpers. Records are double-encoded: serialized as a JSON object, then encoded as a JSON string."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_WHITESPACE = " \t\r\n"
# Randomized so that producers cannot predict the sentinel and include it in a message.
END_SENTINEL = f"end_{uuid.uuid4().hex[:16]}"


def row_json(*fields: Column | str) -> Column:
    """Serialize the fields as a JSON object, preserving their order and including nulls."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def wire_encode(text: Column) -> Column:
    """Encode `text` as a JSON string and return its UTF-8 bytes."""
    return F.to_json(text.cast("variant")).cast("binary")


def message_text() -> Column:
    """Return the raw value of a log message as a string."""
    return F.col("msg_value").cast("string")


def _parse_with_sentinel(
    text: Column, sentinel: str, data_type: str, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse `text` into a one-element array, or an empty array if it is not exactly one JSON value of `data_type`.

    On its own, `from_json` ignores trailing content after the first value, and returns the same all-null struct
    for malformed and empty objects. Wrapping the text in an array, followed by a sentinel that it cannot forge,
    handles both in a single pass: the sentinel is the second element only if the text is one well-formed value.
    """
    wrapped = F.concat(F.lit(f'{{"{END_SENTINEL}":['), text, F.lit(f",{sentinel}]}}"))
    document = F.from_json(
        wrapped, f"{END_SENTINEL} array<{data_type}>", STRICT_JSON_OPTIONS
    )
    # Each reference to `document` may re-parse the text, so bind it to a lambda argument for validation.
    validated = F.filter(
        F.array(document), lambda parsed: is_sentinel(F.get(parsed[END_SENTINEL], 1))
    )
    return F.transform(validated, lambda parsed: parsed[END_SENTINEL][0])


def is_quoted(text: Column) -> Column:
    """Check whether `text` starts with a double quote, ignoring leading JSON whitespace."""
    return F.ltrim(text, F.lit(JSON_WHITESPACE)).startswith('"')


def wire_decode(text: Column) -> Column:
    """Losslessly decode `text` if it is exactly one JSON string, otherwise return it unchanged."""
    decoded = _parse_with_sentinel(
        F.when(is_quoted(text), text),
        f'"{END_SENTINEL}"',
        "string",
        lambda x: x == END_SENTINEL,
    )
    return F.coalesce(F.get(decoded, 0), text)


def strip_escapes(text: Column) -> Column:
    """Remove one leading quote, one trailing quote and all backslashes from `text`.

    This is cheaper than `wire_decode` and equivalent as long as no value needs escaping. Otherwise it is
    lossy: the Unicode escape for U+00E9 becomes `u00e9`, and a quote inside a value corrupts the record.
    """
    leading = text.startswith('"').cast("int")
    trailing = text.endswith('"').cast("int")
    unquoted = text.cast("binary").substr(
        leading + 1, F.octet_length(text) - leading - trailing
    )
    return F.replace(unquoted.cast("string"), F.lit("\\"), F.lit(""))


def parse_payload(text: Column, schema: str) -> Column:
    """Parse `text` into a struct matching `schema`. Return null unless it is exactly one JSON object.

    Keys are case-sensitive and unknown keys are ignored. A missing or mistyped field becomes null without affecting
    the others. String fields accept any value, storing non-string values as JSON text.
    """
    schema_with_sentinel = f"struct<{schema}, {END_SENTINEL} boolean>"
    record = _parse_with_sentinel(
        text,
        f'{{"{END_SENTINEL}":true}}',
        schema_with_sentinel,
        lambda x: x[END_SENTINEL],
    )
    return F.get(F.transform(record, lambda fields: fields.dropFields(END_SENTINEL)), 0)


def parse_fields(text: Column) -> Column:
    """Parse `text` into a map of all keys to string values. Return null unless it is exactly one JSON object."""
    fields = _parse_with_sentinel(
        text,
        f'{{"{END_SENTINEL}":true}}',
        "map<string,string>",
        lambda x: x[END_SENTINEL] == "true",
    )
    return F.get(fields, 0)


def is_json_object(text: Column) -> Column:
    """Check whether `text` is exactly one well-formed JSON object. Never returns null."""
    return parse_payload(text, "unused string").isNotNull()


def is_empty(text: Column) -> Column:
    """Check whether `text` is null or empty. Never returns null."""
    return text.isNull() | (F.octet_length(text) == 0)


UNWRAPPERS = {"decode": wire_decode, "strip": strip_escapes}
