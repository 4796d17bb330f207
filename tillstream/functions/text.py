"""Text functions: payload decoding, splitting, and word folding.

Everything except :func:`fold_words` is a built-in JVM expression and stays
inside whole-stage code generation.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java regex for characters that separate folded words: anything that is not
# a letter, a combining mark or a decimal digit.
WORD_SEPARATOR = r"[^\p{L}\p{M}\p{Nd}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c) -> Column:
    """Bytes (or text) as UTF-8 text; each invalid sequence becomes U+FFFD.

    Never fails; null stays null and empty stays empty.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def utf8_is_valid(c) -> Column:
    """True when the bytes are well-formed UTF-8 (null for null input)."""
    return F.is_valid_utf8(_col(c).cast("string"))


def literal_pattern(sep: str) -> str:
    """A Java regex that matches ``sep`` literally (``split`` takes a regex).

    A single ordinary character is passed as is, which keeps the JVM's
    non-regex fast path for splitting; anything else is quoted.
    """
    if len(sep) == 1 and sep not in ".$|()[]{}^?*+\\":
        return sep
    return r"\Q" + sep + r"\E"


def split_tokens(c, sep: str = " ") -> Column:
    """Split at every occurrence of ``sep``; repeated, leading and trailing
    separators give empty tokens and an empty line gives one empty token."""
    return F.split(_col(c), literal_pattern(sep), -1)


def positioned_tokens(c, sep: str = " ") -> Column:
    """``posexplode`` generator of (pos, token) over :func:`split_tokens`, pos 0-based."""
    return F.posexplode(split_tokens(c, sep))


def is_blank(c) -> Column:
    """True for an empty string or one made only of white space."""
    return _col(c).rlike(r"^\s*$")


def strip_space(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def word_runs(c) -> Column:
    """Array of maximal runs of letters, marks and digits; no empty entries."""
    return F.filter(F.split(_col(c), WORD_SEPARATOR, -1), lambda w: w != F.lit(""))


def composed_signs(c) -> Column:
    """The text, normalised if a mark follows a sign.

    Such a mark may belong to the sign (an equals sign and a stroke are one "not
    equal" sign), which counts when the text is cut into words.
    """
    c = _col(c)
    return F.coalesce(_fold_series(F.when(c.rlike(_MARKED_SIGN), c)), c)


_MARKED_SIGN = r"[^\p{L}\p{M}\p{Nd}]\p{M}"


def _make_folder():
    """Build the Arrow-batched folding UDF.

    Defined inside a factory so that it is shipped to Python workers by
    value and does not need this package installed on the executors.
    """

    def fold(words: pd.Series) -> pd.Series:
        import unicodedata

        return words.map(lambda w: None if w is None else unicodedata.normalize("NFC", w).lower())

    return F.pandas_udf(fold, T.StringType())


_fold_series = _make_folder()


# Every character NFC can change lies at or above U+0300.
_MAYBE_NFC_SENSITIVE = r"[^\x00-\x{2FF}]"


@functools.lru_cache(maxsize=1)
def nfc_sensitive_class() -> str:
    """Java regex class of the characters that NFC normalisation may change in context.

    Derived from the Unicode database: characters with a non-zero combining
    class (they may be reordered or composed), characters that are the
    second half of a canonical pair decomposition, the Hangul vowel and
    trailing jamo (composed algorithmically), and characters that NFC maps
    to something else on their own.  Combining marks are matched by their
    category, which the JVM looks up in a table; the few dozen remaining
    ranges are listed.  A word with none of them is already in NFC form.
    """
    points = set(range(0x1161, 0x1176)) | set(range(0x11A8, 0x11C3))
    for cp in range(0x300, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.combining(ch) or unicodedata.normalize("NFC", ch) != ch:
            points.add(cp)
        parts = unicodedata.decomposition(ch).split()
        if len(parts) == 2 and not parts[0].startswith("<"):
            points.add(int(parts[1], 16))
    others = sorted(p for p in points if not unicodedata.category(chr(p)).startswith("M"))
    ranges: list[list[int]] = []
    for cp in others:
        if ranges and cp == ranges[-1][1] + 1:
            ranges[-1][1] = cp
        else:
            ranges.append([cp, cp])
    body = "".join(f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges)
    return "[\\p{M}" + body + "]"


def needs_nfc(c) -> Column:
    """True for text that NFC normalisation may change."""
    c = _col(c)
    return c.rlike(_MAYBE_NFC_SENSITIVE) & c.rlike(nfc_sensitive_class())


def fold_words(c) -> Column:
    """NFC-normalise, then lower-case (locale-independent).

    Spark has no built-in Unicode normaliser.  Words that NFC leaves
    unchanged (no character of :func:`nfc_sensitive_class`; a cheap test
    for characters at or above U+0300 runs first) are folded by the JVM's
    ``lower``; only the others go through an Arrow-batched Python helper,
    and the rest are passed to it as nulls, so their text never leaves the JVM.
    """
    c = _col(c)
    return F.coalesce(_fold_series(F.when(needs_nfc(c), c)), F.lower(c))
