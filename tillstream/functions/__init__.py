"""Column-level functions built from Spark's own expressions."""

from tillstream.functions.json import (
    encode_json,
    encode_json_bytes,
    parse_json,
    parse_payload,
    with_computed_once,
)
from tillstream.functions.records import format_keyed_line, format_pair, keyed_parts, pair_parts
from tillstream.functions.text import (
    fold_words,
    is_blank,
    positioned_tokens,
    split_tokens,
    strip_space,
    utf8_is_valid,
    utf8_text,
    word_runs,
)

__all__ = [
    "encode_json", "encode_json_bytes", "parse_json", "parse_payload", "with_computed_once",
    "format_keyed_line", "format_pair", "keyed_parts", "pair_parts",
    "fold_words", "is_blank", "positioned_tokens", "split_tokens", "strip_space",
    "utf8_is_valid", "utf8_text", "word_runs",
]
