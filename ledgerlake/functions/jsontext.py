"""JSON text checked against declared field types.

Text is parsed once into a VARIANT value. A payload is well formed when it is a JSON object and each declared
field is missing, null, or of its declared JSON type; other fields are ignored. A plain ``from_json`` cannot
tell ``{"device": 5}`` from ``{"device": "5"}`` (it turns the number into text), so the check reads each
field's JSON type from the variant instead. Everything runs in the JVM, without Python workers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parse import _col

# Variant type names accepted for each declared field type.
_ACCEPTED = {
    "string": ("STRING",),
    "boolean": ("BOOLEAN",),
    "object": None,  # any OBJECT<...>
    "array<string>": ("ARRAY<STRING>", "ARRAY<VOID>"),
}


def parsed(text: str | Column) -> Column:
    """The text as a VARIANT, or null when it is null, empty or not one JSON value.

    The parser stops after the first value and ignores what follows, so the text must also parse as the only element
    of an array and as the only field of an object.
    """
    text = _col(text)
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    alone = alone & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(alone, F.try_parse_json(text))


def _field_ok(v: Column, path: str, kind: str) -> Column:
    t = F.schema_of_variant(F.try_variant_get(v, f"$.{path}", "variant"))
    accepted = _ACCEPTED[kind]
    type_ok = t.startswith("OBJECT<") if accepted is None else t.isin(*accepted)
    return t.isNull() | (t == F.lit("VOID")) | type_ok


def well_formed(v: Column, fields: Mapping[str, str]) -> Column:
    """True when ``v`` is a JSON object whose declared fields (dotted paths) have their declared types."""
    ok = v.isNotNull() & F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    for path, kind in fields.items():
        ok = ok & _field_ok(v, path, kind)
    return F.coalesce(ok, F.lit(False))


def field(v: Column, path: str, kind: str) -> Column:
    """Typed value of a declared field (null when missing or JSON null)."""
    return F.try_variant_get(v, f"$.{path}", kind)
