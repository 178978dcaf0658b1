"""Column functions: native Spark expressions, no Python UDFs."""

from lectern.functions.keys import hour_of_day, row_fingerprint, utc_date
from lectern.functions.labels import UNIVERSES, decode_label, encode_label
from lectern.functions.text import WHITESPACE, normalize_name, strip_text, token_key, word_tokens

__all__ = [
    "WHITESPACE", "strip_text", "normalize_name", "word_tokens", "token_key",
    "UNIVERSES", "encode_label",
    "row_fingerprint", "utc_date", "hour_of_day",
]
