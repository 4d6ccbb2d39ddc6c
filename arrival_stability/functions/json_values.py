"""Typed accessors for the feed's loosely typed JSON, which is stored as VARIANT.

A value is *absent* if it is missing, null or the empty string; `0` and `false` are present. Accessors never
raise: unparseable values become null, and the `is_invalid_*` predicates distinguish them from absent values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrival_stability.functions.text import strip_whitespace

# Strings that `as_flag` parses as true.
TRUTHY_STRINGS = ("true", "t", "1", "yes", "y")

# Epoch seconds at the start of year 1 and the end of year 9999.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# ISO 8601 in extended or basic format. Digit-only strings are rejected because they could be a quoted epoch value.
ISO_TIMESTAMP_PATTERN = (
    r"^(?!\d+$)(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(?:Z|([+-]\d\d)(?::?(\d\d))?)?)?$"
)
FULL_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$"
)

# VARIANT drops a number's trailing zeros and exponent. Numbers whose literal text matters are therefore parsed as
# strings prefixed with this sentinel, a Unicode noncharacter reserved for internal use.
_NUMBER_SENTINEL = "\ufdd0"
# Suffixes of the keys that hold IDs, names and flags.
_TEXT_KEY_PATTERN = (
    "[iI]d|[nN]ame|[cC]ode|headsign|city|url|[sS]tation|RealTime|real_time|monitored"
)
_FRACTIONAL_VALUE_PREFIX_PATTERN = (
    rf':(?=\s*+(?:-?\d++[.eE]|-0))(?<=(?:{_TEXT_KEY_PATTERN})"\s{{0,16}}:)\s*+'
)
_JSON_NUMBER_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}])"

# Maps the first four characters of a value's inferred Spark type to its JSON type.
_JSON_TYPE_BY_PREFIX = {
    "VOID": "null",
    "STRI": "string",
    "BIGI": "number",
    "DECI": "number",
    "DOUB": "number",
    "BOOL": "boolean",
    "ARRA": "array",
    "OBJE": "object",
}

# Casting array elements or object values to this type lets them be counted without being copied.
_PLACEHOLDER_STRUCT_TYPE = "struct<_:int>"


def preserve_number_literals(json_text: Column | str) -> Column:
    """Rewrite JSON so that an ID, name or flag such as `7.0` is not normalised to `7`. Read it with `as_text`."""
    return F.regexp_replace(
        json_text,
        _FRACTIONAL_VALUE_PREFIX_PATTERN + _JSON_NUMBER_PATTERN,
        f':"{_NUMBER_SENTINEL}$1"',
    )


def extract_field(value: Column | str, path: str, data_type: str = "variant") -> Column:
    """Extract the field at a dotted, case-sensitive path, or null if the value is not an object.

    Uses a struct cast because Spark's path lookup throws internally on every missing path,
    and most candidate field names are missing.
    """
    return field(extract_struct(value, [path], data_type), path)


def extract_struct(
    value: Column | str, paths: Iterable[str], data_type: str = "variant"
) -> Column:
    """Extract several fields in one pass as a struct to read with `field`, or null if the value is not an object."""
    return _try_cast_variant(value, _build_struct_ddl(paths, data_type))


def field(struct_col: Column, path: str) -> Column:
    """Return the field at a dotted path in a struct built by `extract_struct`."""
    return reduce(lambda parent, key: parent[key], path.split("."), struct_col)


def has_field(value: Column | str, path: str) -> Column:
    """Check whether the path holds a non-null value. Arrays are detected without being copied."""
    return F.isnotnull(
        extract_field(value, path, f"array<{_PLACEHOLDER_STRUCT_TYPE}>")
    ) | ~is_null(extract_field(value, path))


def array_elements(value: Column | str) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return _try_cast_variant(value, "array<variant>")


def entries(value: Column | str) -> Column:
    """Return a JSON object as a map sorted by key, or null for any other type."""
    return _try_cast_variant(value, "map<string,variant>")


def array_length(value: Column | str) -> Column:
    """Return the length of a JSON array, or null for any other type."""
    return F.array_size(_try_cast_variant(value, f"array<{_PLACEHOLDER_STRUCT_TYPE}>"))


def object_size(value: Column | str) -> Column:
    """Return the number of keys in a JSON object, or null for any other type."""
    return F.array_size(
        F.map_keys(_try_cast_variant(value, f"map<string,{_PLACEHOLDER_STRUCT_TYPE}>"))
    )


def json_type(value: Column | str) -> Column:
    """Return the JSON type name: null, string, number, boolean, array or object."""
    type_map = F.create_map(
        *(F.lit(text) for pair in _JSON_TYPE_BY_PREFIX.items() for text in pair)
    )
    return F.when(is_object(value), "object").otherwise(type_map[_type_prefix(value)])


def is_json_type(value: Column | str, *type_names: str) -> Column:
    return _type_prefix(value).isin(
        [prefix for prefix, name in _JSON_TYPE_BY_PREFIX.items() if name in type_names]
    )


def is_object(value: Column | str) -> Column:
    return F.isnotnull(_try_cast_variant(value, _PLACEHOLDER_STRUCT_TYPE))


def is_null(value: Column | str) -> Column:
    """Check whether the value is SQL null (missing) or JSON null."""
    return F.isnull(value) | F.is_variant_null(value)


def is_empty_string(value: Column | str) -> Column:
    """Check whether the value is `""`. Only strings cast to binary, which avoids serialising other types to text."""
    return F.equal_null(F.length(_try_cast_variant(value, "binary")), F.lit(0))


def is_present(value: Column | str) -> Column:
    return ~(is_null(value) | is_empty_string(value))


def is_empty(value: Column | str) -> Column:
    """Check whether the value is absent, `[]` or `{}`."""
    return F.coalesce(
        array_length(value) == 0, object_size(value) == 0, ~is_present(value)
    )


def coalesce_present(values: Iterable[Column]) -> Column:
    return _first_matching(values, is_present)


def coalesce_non_empty(preferred: Column, fallback: Column) -> Column:
    """Return `preferred`, or `fallback` if it is empty."""
    return F.when(is_empty(preferred), fallback).otherwise(preferred)


def coalesce_identifier(values: Iterable[Column]) -> Column:
    """Return the first value usable as an ID or name (a non-empty string or a number) as text."""
    return as_text(
        _first_matching(
            values,
            lambda value: is_json_type(value, "string", "number")
            & ~is_empty_string(value),
        )
    )


def only_string(value: Column) -> Column:
    """Return a JSON string, or null for any other type. Unlike `as_*`, the `only_*` accessors do not coerce types."""
    return F.when(is_json_type(value, "string"), _try_cast_variant(value, "string"))


def only_text(value: Column) -> Column:
    """Return a JSON string (including an empty one) or number as text, or null for any other type."""
    return F.when(is_json_type(value, "string", "number"), as_text(value))


def is_zero(value: Column) -> Column:
    """Check whether the value is numeric zero in any notation. The string "0" does not match."""
    preserved_number = F.regexp_extract(
        only_string(value), f"^{_NUMBER_SENTINEL}(.*)", 1
    ).try_cast("double")
    return F.coalesce(only_number(value), preserved_number).eqNullSafe(0)


def only_number(value: Column) -> Column:
    return F.when(is_json_type(value, "number"), _try_cast_variant(value, "double"))


def only_boolean(value: Column) -> Column:
    return F.when(is_json_type(value, "boolean"), _try_cast_variant(value, "boolean"))


def as_text(value: Column | str) -> Column:
    """Return strings unchanged and any other non-null value as JSON text."""
    return F.replace(_try_cast_variant(value, "string"), F.lit(_NUMBER_SENTINEL))


def as_json(value: Column | str) -> Column:
    """Serialise an object or array to JSON, restoring the literals saved by `preserve_number_literals`."""
    return F.regexp_replace(
        _try_cast_variant(value, "string"), f'"{_NUMBER_SENTINEL}([^"]*)"', "$1"
    )


def as_flag(value: Column) -> Column:
    """Return true for `TRUTHY_STRINGS`, ignoring case and surrounding whitespace, and false for other present values."""
    return strip_whitespace(F.nullif(as_text(value), F.lit(""))).rlike(
        f"(?i)^({'|'.join(TRUTHY_STRINGS)})$"
    )


def as_number(value: Column) -> Column:
    """Parse a JSON number or decimal string as a double, ignoring surrounding whitespace."""
    text = strip_whitespace(_try_cast_variant(value, "string"))
    return F.coalesce(
        only_number(value), F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    )


def as_time(value: Column) -> Column:
    """Parse a timestamp from numeric epoch seconds or an ISO 8601 string with a full date. The offset defaults to UTC."""
    seconds = _try_cast_variant(value, "decimal(18,6)")
    from_epoch = F.when(seconds.between(*EPOCH_RANGE), F.timestamp_seconds(seconds))
    return F.when(is_json_type(value, "number"), from_epoch).otherwise(
        _parse_iso_timestamp(_try_cast_variant(value, "string"))
    )


def is_invalid_number(value: Column, number: Column) -> Column:
    """Check whether `as_number` failed to parse a present value."""
    return F.isnull(number) & is_present(value)


def is_invalid_time(value: Column, time: Column) -> Column:
    """Check whether `as_time` failed to parse a present value. Blank strings do not count as invalid."""
    return F.isnull(time) & F.coalesce(
        strip_whitespace(as_text(value)) != "", F.lit(False)
    )


def _parse_iso_timestamp(text: Column) -> Column:
    """Normalise to full ISO 8601 before casting, as Spark's cast is too lenient for some inputs and too strict for others."""
    stripped = strip_whitespace(text)
    with_separators = F.regexp_replace(
        stripped, ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$7 $8:$9"
    )
    with_offset = F.replace(with_separators, F.lit(" :"), F.lit(" +00:"))
    normalized = F.replace(
        F.regexp_replace(with_offset, r"(?<=[T:.])(?!\d)", "00"), F.lit(" ")
    )
    return (
        F.when(text.rlike(FULL_ISO_TIMESTAMP_PATTERN), text)
        .when(stripped.rlike(ISO_TIMESTAMP_PATTERN), normalized)
        .try_cast("timestamp")
    )


def _build_struct_ddl(paths: Iterable[str], leaf_type: str) -> str:
    subpaths_by_key: dict[str, list[str]] = {}
    for key, _, subpath in (path.partition(".") for path in paths):
        subpaths_by_key.setdefault(key, []).append(subpath)
    field_types = {
        key: _build_struct_ddl(subpaths, leaf_type) if all(subpaths) else leaf_type
        for key, subpaths in subpaths_by_key.items()
    }
    return "struct<{}>".format(
        ",".join(f"`{key}`:{data_type}" for key, data_type in field_types.items())
    )


def _first_matching(
    values: Iterable[Column], predicate: Callable[[Column], Column]
) -> Column:
    return F.get(F.filter(F.array(*values), predicate), 0)


def _type_prefix(value: Column | str) -> Column:
    return F.substring(F.schema_of_variant(value), 1, 4)


def _try_cast_variant(value: Column | str, data_type: str) -> Column:
    return F.try_variant_get(value, "$", data_type)
