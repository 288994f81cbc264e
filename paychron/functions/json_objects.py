"""Strict JSON object parsing with Spark's built-in parser.

`from_json` alone is too permissive for payment data: it accepts single quotes, an enclosing array
and trailing content, cannot distinguish a missing key from a null, and parses decimals as doubles.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from paychron.functions.expressions import let
from paychron.schemas import STRING, build_schema

_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_FRACTION = r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_TEXT_MAP = MapType(STRING, STRING)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse `text` into a struct, or return null unless it is exactly one well-formed JSON object.

    String fields receive JSON strings as is and other values as JSON text. The last value of a
    duplicate key is used, and unknown keys are ignored.

    The input is wrapped in an array between two sentinels, which enclose exactly one element only
    if it is a single complete value. The sentinel is the input's hash, so the input cannot forge it.
    """
    sentinel = F.xxhash64(text).cast("string")
    prefix = F.lit('{"items":[{"_marker":"'), sentinel, F.lit('"},')
    suffix = F.lit(',{"_marker":"'), sentinel, F.lit('"}]}')

    def unwrap_object(parsed: Column) -> Column:
        items = parsed["items"]
        is_single_object = (
            parsed["corrupt"].isNull()
            & (F.size(items) == 3)
            & (F.get(items, 0)["_marker"] == sentinel)
            & (F.get(items, 2)["_marker"] == sentinel)
        )
        return F.when(is_single_object, F.get(items, 1).dropFields("_marker"))

    wrapper_schema = build_schema(
        items=ArrayType(build_schema(schema, _marker=STRING)), corrupt=STRING
    )
    return let(
        F.from_json(
            F.concat(*prefix, text, *suffix), wrapper_schema, _STRICT_JSON_OPTIONS
        ),
        unwrap_object,
    )


def parse_object_preserving_numbers(text: Column, schema: StructType) -> Column:
    """Like `parse_object`, but preserve the original formatting of numbers in string fields."""
    return _parse_preserving_numbers(
        text, schema, lambda tagged: parse_object(tagged, schema)
    )


def value_types(text: Column) -> Column:
    """Map each top-level key of a well-formed object to the JSON type of its last value.

    A number with no decimal point or exponent is an 'integer', regardless of magnitude.
    """
    strings_blanked = _replace_values(text, _STRING, F.lit('""'))
    normalized = _replace_values(strings_blanked, _FRACTION, F.lit("0.5"))

    def infer_type(_key: Column, value: Column) -> Column:
        return (
            F.when(value.isNull(), "null")
            .when(value == "", "string")
            .when(value == "0.5", "number")
            .when(value.isin("true", "false"), "boolean")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .otherwise("integer")
        )

    return F.transform_values(_parse_string_map(normalized), infer_type)


def has_keys(text: Column, fields: Column, keys: Sequence[str]) -> Column:
    """Check whether the object has all `keys`, reparsing `text` only if one of them is null."""
    all_non_null = reduce(and_, (fields[key].isNotNull() for key in keys))
    missing_keys = F.array_except(F.lit(list(keys)), F.json_object_keys(text))
    return all_non_null | (F.array_size(missing_keys) == 0)


def parse_nested_map(text: Column, key: str, value: Column) -> Column:
    """Parse `value`, the JSON text at `key`, into a map. Non-objects yield an empty map."""
    # A JSON-encoded object inside a string yields the same text as the object, but requires escapes.
    as_variant = F.from_json(text, f"{key} variant")[key]
    is_string = (
        text.contains("\\") & variant_value_if_type(as_variant, "STRING").isNotNull()
    )
    entries = F.when(
        ~is_string, _parse_preserving_numbers(value, _TEXT_MAP, _parse_string_map)
    )
    return F.coalesce(entries, F.create_map())


def variant_value_if_type(value: Column, type_name: str) -> Column:
    """Return a variant's value if its type is `type_name` (e.g. 'STRING', 'BIGINT'), else null."""
    return F.when(F.schema_of_variant(value) == type_name, value.try_cast(type_name))


def as_integer(value: Column) -> Column:
    """Parse a string field as a 64-bit integer, or return null if it is invalid."""
    return F.when(value.rlike(r"\A-?[0-9]++\z"), value.try_cast("bigint"))


def _replace_values(text: Column, value_pattern: str, replacement: Column) -> Column:
    """Replace matching JSON values at any depth, ignoring matches inside strings and keys."""
    match_pattern = rf"(?:{value_pattern})(?={_WHITESPACE}[,}}\]])"
    skip_pattern = rf'(?:[^"0-9-]++|(?!{match_pattern})(?:{_STRING}|[-+.0-9eE]++))*+'
    pattern = rf"\G(?<before>{skip_pattern})(?<value>{match_pattern})"
    return F.regexp_replace(
        text, F.lit(pattern), F.concat(F.lit("${before}"), replacement)
    )


def _parse_preserving_numbers(
    text: Column, data_type: DataType, parse: Callable[[Column], Column]
) -> Column:
    """Parse `text`, temporarily encoding numbers the parser would reformat as tagged strings.

    The tag contains the input's hash, so the input cannot forge it.
    """
    tag, quote = F.concat(
        F.lit("#"), F.xxhash64(text).cast("string"), F.lit("#")
    ), F.lit('"')
    open_tag = F.concat(quote, tag)
    close_tag = F.concat(tag, quote)

    def strip_tags(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            fields = (
                strip_tags(value[f.name], f.dataType).alias(f.name) for f in data_type
            )
            return F.when(value.isNotNull(), F.struct(*fields))
        if isinstance(data_type, MapType):
            return F.transform_values(
                value, lambda _, map_value: strip_tags(map_value, data_type.valueType)
            )
        return (
            reduce(F.replace, [open_tag, close_tag, tag], value)
            if data_type == STRING
            else value
        )

    def parse_tagged(tagged: Column) -> Column:
        return let(
            parse(tagged),
            lambda v: F.when(tagged == text, v).otherwise(strip_tags(v, data_type)),
        )

    replacement = F.concat(open_tag, F.lit("${value}"), close_tag)
    tagged = _replace_values(text, f"{_FRACTION}|-0", replacement)
    # Most inputs have no such numbers, and this pre-check is cheaper than the string-aware scan.
    may_need_tagging = text.rlike(rf"[:,\[]{_WHITESPACE}(?:-0|-?[0-9]++[.eE])")
    return let(F.when(may_need_tagging, tagged).otherwise(text), parse_tagged)


def _parse_string_map(text: Column) -> Column:
    """Parse a JSON object into a string map, keeping the last value of each duplicate key."""
    return let(
        F.reverse(F.map_entries(F.from_json(text, _TEXT_MAP))), _deduplicate_map_entries
    )


def _deduplicate_map_entries(entries: Column) -> Column:
    def get_first_entry(key: Column) -> Column:
        return F.element_at(entries, F.array_position(entries["key"], key).cast("int"))

    keys = F.array_distinct(entries["key"])
    has_duplicates = F.size(keys) < F.size(entries)
    unique_entries = F.when(
        has_duplicates, F.transform(keys, get_first_entry)
    ).otherwise(entries)
    return F.map_from_entries(unique_entries)
