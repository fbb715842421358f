"""The result line that a run prints: `RESULT_JSON=` and a JSON object, its payload.

A parsed payload is a map from keys, in written order, to values that `typed_value` and
`value_text` read. So unknown keys survive, and a value of the wrong JSON type is not coerced.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

RESULT_MARKER = "RESULT_JSON="

WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# 12 and "12" are indistinguishable once parsed as strings, so the colon before a string value is
# first copied into it as a type marker. Keys are not preceded by a colon and stay unmarked.
STRING_BODY = r'((?:[^"\\]++|\\.)*+"?+)'
UNMARKED_STRING = rf'(?:(:)[ \t\r\n]*+"|"){STRING_BODY}'
MARKED_STRING = rf'(?:(:)":|"){STRING_BODY}'

# The pattern that the start of a parsed value must match to be cast to each Spark type.
VALUE_PATTERNS = {
    "long": r"\A-?[0-9]++\z",
    "double": r"\A-?[0-9]",
    "boolean": r"\A(?:true|false)",
    "string": r"\A:",
}


def format_result_line(payload: Mapping[str, Any]) -> str:
    """Serialize a run's metrics as a result line."""
    return RESULT_MARKER + json.dumps(dict(payload), sort_keys=True)


def extract_payload_json(line: Column) -> Column:
    """Return the text after the result marker, with surrounding whitespace trimmed."""
    return F.btrim(F.substr(line, F.lit(len(RESULT_MARKER) + 1)), F.lit(WHITE_SPACE))


def parse_payload(line: Column) -> Column:
    """Parse a result line, returning null unless the payload is exactly one JSON object.

    Duplicate keys keep their first position and their last value.
    """
    raw_json = extract_payload_json(line)
    marked_json = F.regexp_replace(raw_json, UNMARKED_STRING, '$1"$1$2')
    # Spark ignores trailing content after a complete value. No trailing content is valid inside
    # both an array and an object, so require the payload to parse in both.
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), raw_json, F.lit("]"))) == 1
    )
    wrapped_json = F.when(
        is_single_value, F.concat(F.lit('{"payload":'), marked_json, F.lit("}"))
    )
    parsed = F.from_json(wrapped_json, "map<string, map<string, string>>", STRICT_JSON)
    return F.get(F.transform(F.map_values(parsed), _deduplicate_keys), 0)


def _deduplicate_keys(fields: Column) -> Column:
    keys = F.map_keys(fields)
    values = F.map_values(fields)
    distinct_keys = F.array_distinct(keys)

    def get_last_value(key: Column) -> Column:
        return F.element_at(values, -F.array_position(F.reverse(keys), key).cast("int"))

    deduplicated = F.map_from_arrays(
        distinct_keys, F.transform(distinct_keys, get_last_value)
    )
    return F.when(F.size(distinct_keys) < F.size(keys), deduplicated).otherwise(fields)


def cast_payload_value(value: Column, data_type: str) -> Column:
    """Cast a payload value to a type in `VALUE_PATTERNS`, or return null on a type mismatch."""
    converted = (
        F.substr(value, F.lit(2))
        if data_type == "string"
        else value.try_cast(data_type)
    )
    return F.when(value.rlike(VALUE_PATTERNS[data_type]), converted)


def format_payload_value(value: Column) -> Column:
    """Format a payload value for result files, rendering booleans as `True` and `False`."""
    bool_text = F.initcap(cast_payload_value(value, "boolean").cast("string"))
    json_text = F.regexp_replace(value, MARKED_STRING, '$1"$2')
    return F.coalesce(cast_payload_value(value, "string"), bool_text, json_text)
