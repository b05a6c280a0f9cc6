"""Strict JSON Lines parsing.

A line is a *record* if it is exactly one valid JSON object; every other line is *malformed*.
Records are parsed to ``VARIANT``, which distinguishes missing fields from null ones and preserves
fields that are not in the schema. The parsing steps are SQL expressions, so DataFrames and catalog
views share one definition.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    lit,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_variant_get,
)

from trailhouse.schemas import EVENT_FIELDS, RAW_EVENTS

# Spark's JSON parsers stop after the first value and would accept `{} junk`. The line is therefore
# parsed as `[<line>, <hash of line>]`: the hash comes second only if the line is a single value.
# `explode` prevents the optimizer from inlining the parse into every downstream filter.
_WRAPPED_JSON_EXPR = "explode(array(try_parse_json(concat('[', line, ',', xxhash64(line), ']')))) AS sealed"
_RECORD_EXPR = r"""
    CASE WHEN try_variant_get(sealed, '$[1]', 'bigint') = xxhash64(line)
          AND startswith(trim(LEADING ' \t\r\n' FROM line), '{')
         THEN variant_get(sealed, '$[0]')
    END AS record"""
_FIELD_EXPRS = [
    f"try_variant_get(record, '$.{name}', '{RAW_EVENTS[name].dataType.simpleString()}') AS {name}"
    for name in EVENT_FIELDS
]

# Projections, applied in order, that derive `record`, `malformed` and the event fields from `line`.
PARSING_STEPS = (
    ("*", _WRAPPED_JSON_EXPR),
    ("* EXCEPT (sealed)", _RECORD_EXPR),
    ("*", "record IS NULL AS malformed", *_FIELD_EXPRS),
)


def record_field(name: str) -> Column:
    """Return a top-level field of ``record`` as a variant; SQL null only if it is missing."""
    return try_variant_get("record", f"$.{name}", "variant")


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    # Map Spark type names to their JSON equivalents.
    json_types = {
        "STRING": "string",
        "BIGINT": "number",
        "DECIMAL": "number",
        "DOUBLE": "number",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    lookup = create_map(*(lit(text) for pair in json_types.items() for text in pair))
    type_name = substring_index(
        substring_index(schema_of_variant(value), "<", 1), "(", 1
    )
    return try_element_at(lookup, type_name)


def may_contain(line: Column, word: str) -> Column:
    """Build a cheap prefilter for a plain word.

    It is false only if no JSON string in ``line`` can decode to ``word``.
    """
    return line.contains(word) | line.contains("\\u")
