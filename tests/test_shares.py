"""Reader shares of a shared group: properties over many partition and reader counts."""

from hypothesis import given
from hypothesis import strategies as st

from topicflow.sources.topics import kafka_source_options
from topicflow.streaming.readers import reader_shares


@given(st.integers(min_value=0, max_value=200), st.integers(min_value=1, max_value=50))
def test_shares_are_disjoint_contiguous_and_complete(partitions, readers):
    shares = reader_shares(partitions, readers)
    assert len(shares) == readers
    flat = [p for share in shares for p in share]
    assert flat == list(range(partitions))            # complete, disjoint, in reader order
    sizes = [len(s) for s in shares]
    assert max(sizes) - min(sizes) <= 1
    assert sizes == sorted(sizes, reverse=True)       # the first readers take the extra partitions
    assert all(s == list(range(s[0], s[-1] + 1)) for s in shares if s)


def test_known_shares():
    assert reader_shares(4, 2) == [[0, 1], [2, 3]]
    assert reader_shares(4, 5) == [[0], [1], [2], [3], []]
    assert reader_shares(12, 5) == [[0, 1, 2], [3, 4, 5], [6, 7], [8, 9], [10, 11]]


def test_shares_and_positions_become_source_options():
    assert kafka_source_options(["a", "b"]) == {"subscribe": "a,b", "startingOffsets": "earliest"}
    assert kafka_source_options(["a"], {"a": range(2, 4)}, max_records="500") == {
        "assign": '{"a": [2, 3]}', "startingOffsets": "earliest", "maxOffsetsPerTrigger": "500"}
    assert kafka_source_options(["a"], positions={("a", 1): 7, ("a", 0): 0}) == {
        "assign": '{"a": [0, 1]}', "startingOffsets": '{"a": {"0": 0, "1": 7}}'}


def test_hand_over_reads_every_record_once(spark):
    from topicflow.streaming.readers import commit_positions, resume_from
    # Record ids made up for the test: partitions 0-1 existed before growth, 2-3 after.
    ids = [("t", p, o) for p in range(4) for o in range(0, 20, 3 if p % 2 else 2)]
    records = spark.createDataFrame(ids, "topic string, partition int, offset long")
    first = records.where("partition < 2")
    positions = commit_positions(first)
    assert sorted(tuple(r) for r in positions.collect()) == [("t", 0, 19), ("t", 1, 19)]
    second = resume_from(records, positions)
    got_first = {tuple(r) for r in first.collect()}
    got_second = {tuple(r) for r in second.collect()}
    assert not got_first & got_second
    assert got_first | got_second == set(ids)
    assert {p for _, p, _ in got_second} == {2, 3}
