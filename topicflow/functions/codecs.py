"""Payload codecs: bytes to text, JSON checks, trade payload encode/decode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text(c: Column | str) -> Column:
    """Bytes decoded as UTF-8; invalid sequences become U+FFFD; null stays null."""
    return F.make_valid_utf8(_c(c).cast("string"))


def valid_utf8(c: Column | str) -> Column:
    """True when the bytes are valid UTF-8 (null for null)."""
    return F.is_valid_utf8(_c(c).cast("string"))


def json_variant(c: Column | str) -> Column:
    """Parse UTF-8 JSON text (or bytes) into a VARIANT; null unless it is exactly one JSON value.

    Spark's parser stops after the first complete value.  So the text is parsed as the first
    element of an array whose second and last element is the text's checksum: text after the value
    would end the array early, or put something else in the second place.
    """
    txt = _c(c).cast("string")
    checksum = F.crc32(txt.cast("binary"))
    pair = F.try_parse_json(F.concat(F.lit("["), txt, F.lit(","), checksum.cast("string"), F.lit("]")))
    alone = (F.try_variant_get(pair, "$[1]", "bigint") == checksum) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def json_kind(v: Column) -> Column:
    """Top-level JSON type name of a variant, e.g. OBJECT, ARRAY, STRING, BIGINT."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_json_object(c: Column | str) -> Column:
    """True when the text is exactly one JSON object (surrounding white space allowed)."""
    v = json_variant(c)
    return F.coalesce(json_kind(v) == F.lit("OBJECT"), F.lit(False))


_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def field_kind(v: Column, field: str) -> Column:
    return json_kind(F.try_variant_get(v, f"$.{field}", "variant"))


def typed_field(v: Column, field: str, kind: str) -> Column:
    """Field of a JSON object variant, null when absent or not of JSON ``kind``.

    ``kind`` is ``string``, ``number`` (any numeric), ``integer`` (whole-number
    literal) or ``boolean``.
    """
    k = field_kind(v, field)
    if kind == "string":
        return F.when(k == "STRING", F.try_variant_get(v, f"$.{field}", "string"))
    if kind == "number":
        return F.when(k.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "DOUBLE", "FLOAT"),
                      F.try_variant_get(v, f"$.{field}", "double"))
    if kind == "integer":
        return F.when(k.isin(*_INTEGER_KINDS), F.try_variant_get(v, f"$.{field}", "bigint"))
    if kind == "boolean":
        return F.when(k == "BOOLEAN", F.try_variant_get(v, f"$.{field}", "boolean"))
    raise ValueError(kind)


def decode_trade(value: Column | str) -> Column:
    """Struct(symbol, price, volume) of a trade payload, or null if it does not decode.

    A payload decodes if it is a UTF-8 JSON object with a string ``symbol``, a
    numeric ``price`` and an integer ``volume``; other fields and field order
    do not matter, and the symbol is kept exactly as written.
    """
    raw = _c(value)
    v = F.when(valid_utf8(raw), json_variant(raw))
    is_obj = json_kind(v) == "OBJECT"
    sym = typed_field(v, "symbol", "string")
    price = typed_field(v, "price", "number")
    vol = typed_field(v, "volume", "integer")
    ok = is_obj & sym.isNotNull() & price.isNotNull() & vol.isNotNull()
    return F.when(F.coalesce(ok, F.lit(False)),
                  F.struct(sym.alias("symbol"), price.alias("price"), vol.alias("volume")))


def encode_trade(symbol: Column | str, price: Column | str, volume: Column | str) -> Column:
    """JSON trade payload as bytes; a null price is written as JSON null."""
    s, p, v = _c(symbol), _c(price), _c(volume)
    body = F.to_json(F.struct(s.alias("symbol"), p.alias("price"), v.alias("volume")),
                     {"ignoreNullFields": "false"})
    return body.cast("binary")


def encode_payload(*cols: Column | str) -> Column:
    """Pack typed columns into a JSON object payload (bytes); nulls are written as JSON null."""
    return F.to_json(F.struct(*[_c(c) for c in cols]), {"ignoreNullFields": "false"}).cast("binary")


def decode_payload(value: Column | str, schema, mode: str = "FAILFAST") -> Column:
    """Unpack a JSON payload into a struct of ``schema`` (a StructType or DDL string).

    ``mode`` is ``FAILFAST`` (a malformed payload fails the job) or
    ``PERMISSIVE`` (it decodes to nulls).
    """
    return F.from_json(_c(value).cast("string"), schema, {"mode": mode})
