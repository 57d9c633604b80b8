"""Column functions: message codecs, number and time helpers, tokenising.

All of them return ``Column`` expressions built from Spark built-ins, so they
stay inside whole-stage code generation, except the Avro encoder, which runs
Arrow-batched in Python only when Spark's own Avro support is not loaded.
"""

from riverbank.functions.messages import build_struct, decode_utf8, encode_json, parse_json, payload_text
from riverbank.functions.text import split_tokens
from riverbank.functions.times import epoch_millis_to_date, epoch_millis_to_timestamp, parse_timestamp_utc

__all__ = [
    "build_struct",
    "decode_utf8",
    "encode_json",
    "parse_json",
    "payload_text",
    "split_tokens",
    "epoch_millis_to_date",
    "epoch_millis_to_timestamp",
    "parse_timestamp_utc",
]
