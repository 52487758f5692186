"""Pieces of DuckDB SQL shared by the SQL statements of the jobs (used as test oracles).

``murmur2_ctes`` writes the key-routing hash as a chain of CTEs over a set of
distinct keys, mirroring ``topicflow.functions.hashing`` step by step in plain
SQL: little-endian words from the hex text of the key, folded with
``list_reduce``, then the final mixing steps.
"""

from __future__ import annotations

M = 0x5BD1E995
SEED = 0x9747B28C
P32 = 4294967296

DISTINCT_RECORDS = "(SELECT DISTINCT * FROM topic_log)"


def _le(hexexpr: str, start: str) -> str:
    """DuckDB expression: little-endian value of the 4 bytes at hex position ``start`` (1-based)."""
    parts = [f"substr({hexexpr}, {start} + {o}, 2)" for o in (6, 4, 2, 0)]
    return f"('0x0' || {' || '.join(parts)})::BIGINT"


def murmur2_ctes(source: str, key: str = "k", prefix: str = "mh") -> str:
    """CTEs ending in ``{prefix}_out(k, hash)``; ``source`` yields blobs in column ``key``."""
    word = _le("hx", "i * 8 + 1")
    mixed = f"((({word}) * {M}) % {P32})"
    words = f"list_transform(range(octet_length(k) // 4), lambda i: (xor({mixed}, {mixed} >> 24) * {M}) % {P32})"
    fold = (f"list_reduce(list_prepend(xor({SEED}, octet_length(k)::BIGINT), {words}), "
            f"lambda h, w: xor((h * {M}) % {P32}, w))")
    tail = _le("hx", "(octet_length(k) // 4) * 8 + 1")
    return f"""{prefix}_src AS (SELECT DISTINCT {key} AS k FROM {source}),
{prefix}_a AS (SELECT k, hex(k) AS hx FROM {prefix}_src WHERE k IS NOT NULL),
{prefix}_b AS (SELECT k, hx, {fold} AS h FROM {prefix}_a),
{prefix}_c AS (SELECT k, CASE WHEN octet_length(k) % 4 > 0 THEN (xor(h, {tail}) * {M}) % {P32} ELSE h END AS h
    FROM {prefix}_b),
{prefix}_d AS (SELECT k, xor(h, h >> 13) AS h FROM {prefix}_c),
{prefix}_e AS (SELECT k, (h * {M}) % {P32} AS h FROM {prefix}_d),
{prefix}_out AS (SELECT k, xor(h, h >> 15) AS hash FROM {prefix}_e)"""


def trade_payload_ctes(name: str = "trades") -> str:
    """CTEs ending in ``name``: the distinct records of trade topics whose payload is a valid trade."""
    return f"""d AS (SELECT r.topic, r."partition", r."offset", r."timestamp", r."timestampType",
           TRY(decode(r.value)::JSON) AS j
    FROM {DISTINCT_RECORDS} r JOIN topics t ON t.topic = r.topic WHERE t.payload_format = 'trade'),
{name} AS (SELECT topic, "partition", "offset", "timestamp", "timestampType", j ->> 'symbol' AS symbol,
                  (j ->> 'price')::DOUBLE AS price, (j ->> 'volume')::BIGINT AS volume FROM d
    WHERE json_type(j) = 'OBJECT' AND json_type(j, 'symbol') = 'VARCHAR'
      AND json_type(j, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(j, 'volume') IN ('BIGINT', 'UBIGINT'))"""
