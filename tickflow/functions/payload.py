"""Column expressions that turn message-log payloads into wire fields.

Everything here is a built-in Spark expression, so it runs inside the JVM and
is evaluated per row without any Python round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.schema import PARSED_COLUMNS

_WIRE_KEYS = ("e", "E", "s", "t", "p", "q", "T", "m", "M")
# Integers and booleans are parsed as such: any other token is null then. The
# other keys are parsed as VARIANT so that their JSON type survives, as a typed
# string field turns any token into text.
_PARSE_TYPES = (
    T.VariantType(), T.LongType(), T.VariantType(), T.LongType(), T.VariantType(),
    T.VariantType(), T.LongType(), T.BooleanType(), T.BooleanType(),
)
_LONG_NUMBER = r"(:[ \t\r\n]*)(-?[0-9][0-9.eE+-]{999,})"
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


# Valid UTF-8 sequences, with bytes as the characters of the same number.
_VALID_UTF8 = (
    r"[\x00-\x7F]++|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)


def payload_text(value: Column) -> Column:
    """Decode a binary payload as UTF-8 text.

    Each byte that is not part of a valid UTF-8 sequence becomes U+FFFD; a null
    payload stays null and an empty one becomes the empty string.
    """
    text = value.cast("string")
    # every match is what is valid from the last one on, and the byte that ends it
    latin = F.decode(value, "ISO-8859-1")
    replacement = "$1" + "\ufffd".encode().decode("latin-1")
    mended = F.regexp_replace(latin, rf"\G((?:{_VALID_UTF8})*+)[\x80-\xFF]", replacement)
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(mended, "ISO-8859-1").cast("string"))


def _one_object(text: Column, fields: T.StructType) -> Column:
    """The fields of the text's only JSON object, or null.

    ``from_json`` stops after the first value. Read as the first of two elements
    of an array, the text must be one whole object for the second to follow.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

    def parsed(source: Column) -> Column:
        both = F.from_json(F.concat(F.lit("["), source, F.lit(",{}]")), T.ArrayType(fields), strict)
        return F.when(F.size(both) == 2, F.get(both, F.lit(0)))

    # the parser refuses numbers of over a thousand characters; as strings they keep their text
    quoted = F.regexp_replace(text, _LONG_NUMBER, '$1"$2"')
    return F.coalesce(parsed(text), F.when(text.rlike(_LONG_NUMBER), parsed(quoted)))


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _as_string(v: Column) -> Column:
    return F.when(_json_type(v) == "STRING", F.variant_get(v, "$", "string"))


def _number_literal(text: Column, key: str) -> Column:
    """The literal characters of a JSON number under ``key`` in the raw text."""
    # the key may be written as an escape
    found = F.regexp_extract(text, rf'"(?:{key}|\\u{ord(key):04x})"[ \t\r\n]*:[ \t\r\n]*(-?[0-9][0-9.eE+-]*)', 1)
    return F.when(found != "", found)


def _as_text_or_number(v: Column, literal: Column | None = None) -> Column:
    ty = _json_type(v)
    number = ty.isin(*_NUMBER_TYPES) | ty.startswith("DECIMAL")
    rendered = F.variant_get(v, "$", "string")
    if literal is None:
        as_number = rendered
    else:
        # a nested object may hold a key of the same name earlier in the text
        same = literal.try_cast("double") == rendered.try_cast("double")
        as_number = F.when(same, literal).otherwise(rendered)
    return F.when(ty == "STRING", rendered).when(number, as_number)


def _as_long(v: Column) -> Column:
    return F.when(_json_type(v) == "BIGINT", F.variant_get(v, "$", "bigint"))


def _as_boolean(v: Column) -> Column:
    return F.when(_json_type(v) == "BOOLEAN", F.variant_get(v, "$", "boolean"))


_TYPERS = (
    _as_string,  # e  -> event_type
    _as_long,  # E  -> event_timestamp
    _as_string,  # s  -> symbol
    _as_long,  # t  -> trade_timestamp
    _as_text_or_number,  # p -> price_text
    _as_text_or_number,  # q -> quantity_text
    _as_long,  # T  -> trade_time_ms
    _as_boolean,  # m -> market_status
    _as_boolean,  # M -> market_condition
)


def wire_struct(text: Column, indices: Sequence[int] | None = None, variants: bool = False) -> Column:
    """Parse JSON text into a struct of the nine wire fields.

    Integer and boolean fields have their type already, the others are variants.
    With ``variants`` all are, which takes longer but tells a missing key (SQL
    NULL) from one that holds JSON ``null`` or a mistyped value. Text that is not
    exactly one JSON object yields NULL.

    Select this struct into its own column and type its fields in a second
    projection (``typed_wire_fields``): the optimizer keeps an expensive
    expression that is referenced many times in its own projection, so the
    JSON is parsed once per row. With ``indices`` only those wire keys (by
    position in the wire order) are parsed, which is cheaper.
    """
    chosen = range(len(_WIRE_KEYS)) if indices is None else indices
    types = {i: T.VariantType() if variants else _PARSE_TYPES[i] for i in chosen}
    parsed = T.StructType([T.StructField(_WIRE_KEYS[i], kind) for i, kind in types.items()])
    # the wire keys collide when the session compares names case-insensitively,
    # so a cast gives the fields positional names
    return _one_object(text, parsed).cast(T.StructType([T.StructField(f"w{i}", kind) for i, kind in types.items()]))


def typed_wire_fields(
    struct: Column, text: Column | None = None, indices: Sequence[int] | None = None, variants: bool = False
) -> list[Column]:
    """The nine typed wire columns of a parsed wire struct, named as in PARSED_COLUMNS.

    A field is null when missing, JSON null or of the wrong JSON type: ``e``
    and ``s`` must be strings; ``p`` and ``q`` strings or numbers (a number
    keeps its literal text); ``E``, ``t`` and ``T`` 64-bit integers; ``m`` and
    ``M`` booleans. Strings are kept exactly. With the raw ``text``, a JSON
    number keeps its literal characters (``1e5``, ``1.50``); the variant alone
    renders it in canonical form. The raw text is only searched on rows where
    the field is a number. ``indices`` and ``variants`` are those given to ``wire_struct``.
    """
    out = []
    for i, (name, typer) in enumerate(zip(PARSED_COLUMNS, _TYPERS)):
        if indices is not None and i not in indices:
            continue
        field = struct[f"w{i}"]
        if typer is _as_text_or_number and text is not None:
            out.append(typer(field, _number_literal(text, _WIRE_KEYS[i])).alias(name))
        elif not variants and not isinstance(_PARSE_TYPES[i], T.VariantType):
            out.append(field.alias(name))
        else:
            out.append(typer(field).alias(name))
    return out


def wire_keys_present(struct: Column) -> Column:
    """True when at least one of the nine wire keys is present in a wire struct of variants."""
    present = [struct[f"w{i}"].isNotNull() for i in range(len(PARSED_COLUMNS))]
    out = present[0]
    for p in present[1:]:
        out = out | p
    return F.coalesce(out, F.lit(False))
