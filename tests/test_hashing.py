"""Key routing hash: known hash values, known per-partition counts of keys routed by
the default producer partitioner, and agreement
with an independent Python implementation on random bytes."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.tables import murmur2_py
from topicflow.functions.hashing import key_partition, murmur2

GOLDEN = [(b"", 275646681, 3), (b"a", 2731586172, 4), (b"ab", 316155434, 2), (b"abc", 479470107, 3),
          (b"abcd", 2971317748, 2), ("é€".encode(), 1912689889, 1)]


def _counts(spark, keys, n):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = df.groupBy(key_partition("k", n).alias("p")).count().collect()
    got = {r["p"]: r["count"] for r in rows}
    return [got.get(p, 0) for p in range(n)]


def test_golden_hashes(spark):
    df = spark.createDataFrame([(bytearray(k),) for k, _, _ in GOLDEN], "k binary")
    got = df.select(murmur2("k").alias("h"), key_partition("k", 6).alias("p")).collect()
    assert [(r["h"], r["p"]) for r in got] == [(h, p) for _, h, p in GOLDEN]


def test_python_hash_matches_golden():
    assert [murmur2_py(k) for k, _, _ in GOLDEN] == [h for _, h, _ in GOLDEN]


def test_known_partition_counts(spark):
    assert _counts(spark, [f"key_{i}" for i in range(1, 1001)], 4) == [252, 253, 237, 258]
    assert _counts(spark, [f"key_{i}" for i in range(1, 501)], 3) == [173, 155, 172]
    assert _counts(spark, [f"key_1_{i}" for i in range(1, 101)], 3) == [27, 39, 34]
    assert _counts(spark, [f"key_2_{i}" for i in range(1, 101)], 6) == [17, 15, 20, 11, 18, 19]
    # Same rows from 5 Spark partitions into 6 topic partitions: routing ignores the input layout.
    df = spark.createDataFrame([(f"key_{i}",) for i in range(1, 1001)], "k string").repartition(5)
    rows = {r["p"]: r["count"] for r in df.groupBy(key_partition("k", 6).alias("p")).count().collect()}
    assert [rows[p] for p in range(6)] == [167, 166, 169, 166, 153, 179]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.binary(min_size=0, max_size=40), min_size=1, max_size=30))
def test_hash_agrees_with_python(spark, keys):
    df = spark.createDataFrame([(bytearray(k),) for k in keys], "k binary")
    got = [r[0] for r in df.select(murmur2("k")).collect()]
    assert got == [murmur2_py(k) for k in keys]


def test_null_key_has_no_hash(spark):
    df = spark.createDataFrame([(None,)], "k binary")
    assert df.select(murmur2("k")).collect()[0][0] is None
    assert df.select(F.lit(1)).count() == 1
