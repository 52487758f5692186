"""Key routing hash as a Spark Column expression.

Records with a key are routed to ``(murmur2(key) & 0x7fffffff) mod partitions``,
the default partitioner of Kafka producers.  The hash is the 32-bit MurmurHash2
with seed 0x9747b28c, computed here with built-in functions only: the key bytes
are cut into little-endian 32-bit words with ``substring``/``hex``/``conv`` and
folded with ``aggregate``.  All arithmetic is on non-negative ``bigint`` values
masked to 32 bits after every product (a 32-bit value times the multiplier stays
below 2**63, so nothing overflows in ANSI mode).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# MurmurHash2 constants: multiplier, seed, 32-bit mask.
_M = 0x5BD1E995
_SEED = 0x9747B28C
_MASK = 0xFFFFFFFF


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _mul(c: Column) -> Column:
    return (c * F.lit(_M)).bitwiseAND(F.lit(_MASK))


def _le_word(b: Column) -> Column:
    """Little-endian unsigned value of up to 4 bytes of binary ``b``."""
    pairs = (7, 5, 3, 1)
    return _let(F.hex(b), lambda h: F.conv(F.concat(*[F.substring(h, at, 2) for at in pairs]), 16, 10).cast("bigint"))


def murmur2(key: Column | str) -> Column:
    """Unsigned 32-bit MurmurHash2 of a binary (or string, as UTF-8) column."""
    k = F.col(key) if isinstance(key, str) else key
    k = k.cast("binary")
    n = F.octet_length(k)
    words = F.floor(n / 4).cast("int")
    h0 = F.lit(_SEED).bitwiseXOR(n.cast("bigint"))

    def step(h, i):
        mixed = _let(_mul(_le_word(F.substring(k, i * 4 + 1, 4))), lambda w: _mul(w.bitwiseXOR(F.shiftright(w, 24))))
        return _mul(h).bitwiseXOR(mixed)

    def finish(h):
        tail = _le_word(F.substring(k, words * 4 + 1, 4))
        last = F.when(n % 4 > 0, _mul(h.bitwiseXOR(tail))).otherwise(h)
        return _let(_let(last, lambda x: _mul(x.bitwiseXOR(F.shiftright(x, 13)))), lambda x: x.bitwiseXOR(F.shiftright(x, 15)))

    idx = F.when(words > 0, F.sequence(F.lit(0), words - 1)).otherwise(F.array().cast("array<int>"))
    return F.when(k.isNotNull(), F.aggregate(idx, h0, step, finish))


def positive_hash(key: Column | str) -> Column:
    """``murmur2(key) & 0x7fffffff``."""
    return murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF))


def key_partition(key: Column | str, partitions: Column | int) -> Column:
    """Partition that key routing picks among ``partitions`` partitions."""
    p = F.lit(partitions) if isinstance(partitions, int) else partitions
    return F.pmod(positive_hash(key), p.cast("bigint")).cast("int")
