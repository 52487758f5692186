"""Column expressions used across the operators (all JVM-side, no Python UDFs)."""

from topicflow.functions.hashing import key_partition, murmur2, positive_hash
from topicflow.functions.codecs import (decode_payload, decode_trade, encode_payload, encode_trade,
                                        is_json_object, text, valid_utf8)
from topicflow.functions.timecols import (diff_ms, floor_to, time_of_day, utc_date)

__all__ = ["key_partition", "murmur2", "positive_hash", "decode_payload", "decode_trade", "encode_payload",
           "encode_trade",
           "is_json_object", "text", "valid_utf8", "diff_ms", "floor_to", "time_of_day", "utc_date"]
