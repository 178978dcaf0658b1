"""Text cleaning and tokenising as native expressions.

Spark's ``trim`` removes only U+0020, while the cleaning stage must remove
every character Python's ``str.strip()`` treats as whitespace.  ``btrim``
with an explicit character set does that inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 code points Python's str.strip() removes: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove leading and trailing whitespace code points; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_name(c) -> Column:
    """Strip outer whitespace, then upper-case with full Unicode rules (``ß`` -> ``SS``)."""
    return F.upper(strip_text(c))


def word_tokens(c) -> Column:
    """Array of upper-cased word tokens (runs of letters and digits)."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0), lambda t: F.upper(t))


def token_key(c) -> Column:
    """Tokens joined by one space: equal keys mean equal token sequences.

    Tokens never contain a space, so the join is unambiguous.
    """
    return F.array_join(word_tokens(c), " ")
