"""Column expressions for strict JSON parsing."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_end_of_text"

_STRING_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"'
_MAYBE_NUMBER_PATTERN = r'"\s*+:\s*+[-\d\[{]'
# Captures everything before the next numeric value (skipping string literals), then the number.
_NEXT_NUMBER_PATTERN = (
    r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?=\s*+[,}\]])"
)


def parse_json_struct(json_col: Column, fields: Sequence[str]) -> Column:
    """Parse the given fields of a JSON object into a struct of strings.

    Returns null unless the input is exactly one complete JSON object. Duplicate keys resolve to
    the last value, and numbers are preserved exactly as written.
    """
    has_numbers = json_col.rlike(_MAYBE_NUMBER_PATTERN)
    quoted_json = F.when(has_numbers, _quote_numbers(json_col)).otherwise(json_col)
    fields_ddl = ", ".join(f"{name} string" for name in (*fields, _SENTINEL_FIELD))

    def strip_record_markers(record: Column) -> Column:
        values = [
            _strip_markers(record[name], _number_marker(json_col)).alias(name)
            for name in fields
        ]
        without_sentinel = record.dropFields(_SENTINEL_FIELD)
        return F.when(has_numbers & record.isNotNull(), F.struct(*values)).otherwise(
            without_sentinel
        )

    return _bind_once(
        _parse_single_object(quoted_json, f"struct<{fields_ddl}>"), strip_record_markers
    )


def parse_json_entries(json_col: Column) -> Column:
    """Parse a JSON object into top-level (key, value) string pairs, keeping order and duplicates.

    Returns null unless the input is exactly one complete JSON object.
    """
    return F.map_entries(_parse_single_object(json_col, "map<string, string>"))


def split_json_array(json_col: Column) -> Column:
    """Split a JSON array into one compact JSON string per element, preserving numbers as written.

    Returns null unless the input is exactly one complete array containing only objects.
    """

    def parse_elements(array_json: Column) -> Column:
        sentinel = F.xxhash64(json_col).cast("string")
        wrapped_json = F.concat(
            F.lit("["), array_json, F.lit(',["'), sentinel, F.lit('"]]')
        )
        return _bind_once(
            F.from_json(wrapped_json, "array<array<string>>", _STRICT_JSON_OPTIONS),
            lambda parsed: F.when(
                F.get(F.get(parsed, 1), 0) == sentinel, F.get(parsed, 0)
            ),
        )

    # Blank out string literals so that a string element cannot be mistaken for an object.
    masked_elements = parse_elements(F.regexp_replace(json_col, _STRING_PATTERN, '""'))
    has_only_objects = F.forall(
        masked_elements, lambda element: element.startswith("{")
    )

    def extract_objects(marker: Column) -> Column:
        marked_elements = parse_elements(_quote_numbers(json_col))
        return F.transform(
            marked_elements, lambda element: _strip_markers(element, marker)
        )

    return F.when(
        json_col.rlike(r"^\s*\[") & has_only_objects,
        _bind_once(_number_marker(json_col), extract_objects),
    )


def extract_unknown_fields(json_col: Column, known_fields: Sequence[str]) -> Column:
    """Return the top-level JSON fields that are not in `known_fields` as a single variant."""
    fields = F.try_parse_json(json_col).try_cast("map<string, variant>")
    return F.to_variant_object(
        F.map_filter(fields, lambda name, _: ~name.isin(*known_fields))
    )


def _number_marker(json_col: Column) -> Column:
    return F.format_string("<%x>", F.xxhash64(json_col))


def _quote_numbers(json_col: Column) -> Column:
    """Quote JSON numbers and wrap them in markers derived from the input's hash.

    Spark would otherwise parse them as doubles and lose precision.
    """
    replacement = F.concat(
        F.lit('$1"'),
        _number_marker(json_col),
        F.lit("$2"),
        _number_marker(json_col),
        F.lit('"'),
    )
    return F.regexp_replace(json_col, _NEXT_NUMBER_PATTERN, replacement)


def _strip_markers(value: Column, marker: Column) -> Column:
    return F.regexp_replace(value, F.concat(F.lit('"?'), marker, F.lit('"?')), "")


def _parse_single_object(json_col: Column, object_type: str) -> Column:
    """Parse one JSON object, rejecting trailing content that `from_json` alone would ignore.

    The input is wrapped in an array whose second element is a sentinel holding the input's hash.
    The sentinel is parsed as the second element only if the input is a single JSON value.
    """
    sentinel = F.xxhash64(json_col).cast("string")
    wrapped_json = F.concat(
        F.lit("["), json_col, F.lit(f',{{"{_SENTINEL_FIELD}":"'), sentinel, F.lit('"}]')
    )
    parsed = F.from_json(wrapped_json, f"array<{object_type}>", _STRICT_JSON_OPTIONS)

    def get_first_if_complete(values: Column) -> Column:
        return F.when(F.get(values, 1)[_SENTINEL_FIELD] == sentinel, F.get(values, 0))

    return _bind_once(parsed, get_first_if_complete)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, binding it to a lambda variable so it is evaluated only once."""
    return F.get(F.transform(F.array(value), func), 0)
