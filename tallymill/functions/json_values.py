"""Strict JSON parsing on top of Spark's built-in parser.

`from_json` is strict about numbers, objects and arrays, but coerces any value to its JSON text
for string fields, so "5" and 5 are indistinguishable. `parse_strict` adds the missing type check.

The parser's number length limit is lifted. Two other limits are not configurable in Spark, so
input is treated as malformed if a key exceeds 50,000 characters or nesting exceeds 1,000 levels.
"""

import string
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_position,
    arrays_overlap,
    coalesce,
    concat,
    element_at,
    forall,
    from_json,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_count,
    regexp_replace,
    reverse,
    sha2,
    size,
    substr,
    transform,
    translate,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tallymill.functions.columns import all_of, make_struct, bind_once

# Serialize JSON timestamps as RFC 3339 in UTC, with microsecond precision.
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_STRING_MARKER = "~"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_ESCAPED_LETTER_PATTERN = r"\\u(?:00[4-7]|017f|212a)"
_CORRUPT_RECORD_COLUMN = "_malformed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "maxNumLen": str(2**31 - 1),
}

FieldValidator = Callable[[Column], Column]


def parse_strict(text: Column, schema: StructType) -> Column:
    """Parse the first JSON value into a struct; null unless it is an object matching `schema`.

    Any field may be missing or null. Unknown keys and trailing text are ignored, and duplicate
    keys use the last value. Fields can be strings, numbers, arrays of objects and, at the top
    level, maps of strings.

    Most inputs are parsed once. Those that fail the fast check are reparsed to validate every type.
    """

    def validate_schema(parsed: Column) -> Column:
        passes_fast_check = parsed[
            _CORRUPT_RECORD_COLUMN
        ].isNull() & _strings_are_quoted(text, parsed, schema)
        return when(passes_fast_check | _has_type(_mark_strings(text), schema), parsed)

    return bind_once(_parse(text, schema), validate_schema)


def parse_case_insensitive(
    text: Column, schema: StructType, validators: Mapping[str, FieldValidator]
) -> Column:
    """Parse strings, numbers and maps of strings like `parse_strict`, with case-insensitive keys.

    Field names in `schema` must be lowercase. Every occurrence of a field must have the right type
    and pass its entry in `validators`, and the last non-null value is used. Maps are merged
    instead: later entries overwrite earlier ones, and a null clears the map. The caller must
    validate the final values.

    Member-by-member parsing is a fallback, used when the input has more field occurrences than a
    regular parse populates or otherwise fails the fast check.
    """
    field_pattern = "|".join(schema.names)
    occurrence_count = regexp_count(
        text, lit(rf'(?iu)"(?:{field_pattern})"\s*:|{_ESCAPED_LETTER_PATTERN}')
    )

    def reparse_if_needed(parsed: Column) -> Column:
        non_null_count = sum(
            parsed[name].isNotNull().cast("int") for name in schema.names
        )
        is_fully_parsed = parsed[_CORRUPT_RECORD_COLUMN].isNull() & (
            occurrence_count == non_null_count
        )
        return when(
            is_fully_parsed & _strings_are_quoted(text, parsed, schema),
            parsed.dropFields(_CORRUPT_RECORD_COLUMN),
        ).otherwise(
            bind_once(
                _mark_strings(text),
                lambda marked_json: _parse_by_member(marked_json, schema, validators),
            )
        )

    return bind_once(_parse(text, schema), reparse_if_needed)


def _parse_by_member(
    marked_json: Column, schema: StructType, validators: Mapping[str, FieldValidator]
) -> Column:
    def normalize_member(member: Column) -> Column:
        return make_struct(
            name=_casefold_key(_strip_marker(member["key"])), value=member["value"]
        )

    def is_valid_member(member: Column) -> Column:
        name, value = member["name"], member["value"]
        is_valid = when(value.isNull(), True)
        for field in schema:
            if isinstance(field.dataType, MapType):
                all_strings = forall(
                    _extract_members(value)["value"],
                    lambda v: _has_type(v, StringType()),
                )
                is_valid_value = value.startswith("{") & all_strings
            else:
                is_valid_value = _has_type(value, field.dataType)
            if field.name in validators:
                is_valid_value &= validators[field.name](
                    _cast_value(value, field.dataType)
                )
            is_valid = is_valid.when(name == field.name, is_valid_value)
        return is_valid.otherwise(True)

    def resolve_field_value(members: Column, field: StructField) -> Column:
        values = F.filter(members, lambda member: member["name"] == field.name)["value"]
        if isinstance(field.dataType, MapType):
            return _merge_objects(values)
        return _cast_value(
            try_element_at(array_compact(values), lit(-1)), field.dataType
        )

    def build_struct(members: Column) -> Column:
        field_values = {
            field.name: resolve_field_value(members, field) for field in schema
        }
        return when(forall(members, is_valid_member), make_struct(**field_values))

    is_object = bind_once(
        _parse(marked_json, schema),
        lambda x: x.isNotNull() & x[_CORRUPT_RECORD_COLUMN].isNull(),
    )
    return when(
        is_object,
        bind_once(
            transform(_extract_members(marked_json), normalize_member), build_struct
        ),
    )


def _merge_objects(objects: Column) -> Column:
    """Merge the marked JSON objects after the last null into a single map."""
    empty_entries = array().cast("array<struct<key:string,value:string>>")

    def append_entries(acc: Column, obj: Column) -> Column:
        return coalesce(concat(acc, _extract_members(obj)), empty_entries)

    def to_map(entries: Column) -> Column:
        keys_and_values = [
            transform(entries[name], _strip_marker) for name in ("key", "value")
        ]
        return bind_once(
            array(*keys_and_values), lambda kv: _map_of_last_values(kv[0], kv[1])
        )

    return aggregate(objects, empty_entries, append_entries, to_map)


def _mark_strings(text: Column) -> Column:
    """Prefix every JSON string with `_STRING_MARKER` to distinguish strings from other types."""
    return regexp_replace(text, _STRING_PATTERN, f'"{_STRING_MARKER}$1')


def _strip_marker(value: Column) -> Column:
    return substr(value, lit(len(_STRING_MARKER) + 1))


def _cast_value(value: Column, data_type: DataType) -> Column:
    return (
        _strip_marker(value)
        if isinstance(data_type, StringType)
        else value.try_cast(data_type.simpleString())
    )


def _extract_members(marked_json: Column) -> Column:
    """Return a JSON object's key-value pairs in source order, including duplicate keys."""
    return map_entries(
        from_json(marked_json, "map<string,string>", _STRICT_JSON_OPTIONS)
    )


def _casefold_key(key: Column) -> Column:
    """Apply simple case folding to letters that fold to ASCII, including long s and the Kelvin sign."""
    return translate(
        key, f"{string.ascii_uppercase}\u017f\u212a", f"{string.ascii_lowercase}sk"
    )


def _parse(text: Column, schema: StructType) -> Column:
    return from_json(
        text,
        StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
        _STRICT_JSON_OPTIONS,
    )


def _strings_are_quoted(text: Column, parsed: Column, schema: StructType) -> Column:
    """Run a fast check that every key is followed by a string or null.

    False negatives are possible, but false positives are not. Keys of non-string fields are
    exempt unless they also appear inside a map.
    """
    exempt_keys = sorted(set(_non_string_keys(schema)))
    exemption_pattern = "".join(rf'(?<![^\\]"{key}":)' for key in exempt_keys)
    map_cols = [
        parsed[field.name] for field in schema if isinstance(field.dataType, MapType)
    ]
    return all_of(
        ~text.rlike(rf':(?! ?["n])(?<=["\s]:){exemption_pattern}'),
        *[
            map_col.isNull() | ~arrays_overlap(map_keys(map_col), lit(exempt_keys))
            for map_col in map_cols
        ],
    )


def _non_string_keys(schema: StructType) -> Iterator[str]:
    for field in schema:
        if not isinstance(field.dataType, StringType):
            yield field.name
        if isinstance(field.dataType, ArrayType):
            yield from _non_string_keys(field.dataType.elementType)


def _has_type(value: Column, data_type: DataType) -> Column:
    """Check whether a JSON value is null or matches `data_type`.

    Every string in the value must already be prefixed with `_STRING_MARKER`.
    """
    if isinstance(data_type, StructType):
        marked_schema = StructType(
            [
                StructField(_STRING_MARKER + field.name, StringType())
                for field in data_type
            ]
        )
        matches_type = bind_once(
            _parse(value, marked_schema),
            lambda members: all_of(
                members[_CORRUPT_RECORD_COLUMN].isNull(),
                *[
                    _has_type(members[_STRING_MARKER + field.name], field.dataType)
                    for field in data_type
                ],
            ),
        )
    elif isinstance(data_type, ArrayType):
        items = from_json(value, "array<string>")
        matches_type = value.startswith("[") & forall(
            items, lambda v: _has_type(v, data_type.elementType)
        )
    elif isinstance(data_type, MapType):
        items = map_values(deduplicate_map_keys(from_json(value, "map<string,string>")))
        matches_type = value.startswith("{") & forall(
            items, lambda v: _has_type(v, data_type.valueType)
        )
    elif isinstance(data_type, StringType):
        matches_type = value.startswith(_STRING_MARKER)
    else:
        matches_type = value.try_cast(data_type.simpleString()).isNotNull()
    return value.isNull() | matches_type


def deduplicate_map_keys(parsed_map: Column) -> Column:
    """Keep the last value for each map key, since Spark's JSON parser preserves duplicate keys."""
    return bind_once(
        parsed_map, lambda x: _map_of_last_values(map_keys(x), map_values(x))
    )


def _map_of_last_values(keys: Column, values: Column) -> Column:
    def get_last_value(key: Column) -> Column:
        return element_at(values, -array_position(reverse(keys), key).cast("int"))

    distinct_keys = array_distinct(keys)
    has_duplicates = size(distinct_keys) < size(keys)
    last_values = when(
        has_duplicates, transform(distinct_keys, get_last_value)
    ).otherwise(values)
    return map_from_arrays(distinct_keys, last_values)


def starts_with_null(text: Column) -> Column:
    """Check whether the first JSON value in `text` is `null`."""
    return coalesce(text.rlike(r"\A[ \t\r\n]*null"), lit(False))


def is_single_json_value(text: Column) -> Column:
    """Check whether `text` is exactly one strict JSON value, ignoring surrounding whitespace.

    The parser stops after the first value. To detect trailing content, the input is wrapped in an
    array with its own digest as a sentinel, which the input cannot contain. The parsed array must
    have exactly two elements, with the digest second.
    """
    digest = sha2(text, 256)
    wrapped = concat(lit("["), text, lit(',"'), digest, lit('"]'))
    trailing_items = F.slice(
        from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    )
    return coalesce(trailing_items == array(digest), lit(False))
