"""Column expressions over message text: splitting, normalising and hashing.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line break: CR LF, a lone CR or a lone LF each count once.
LINE_BREAK = r"\r\n|[\r\n]"
# Word tokens are cut at line breaks and at every single space, so two spaces
# give an empty token between them; tabs do not split.
WORD_BREAK = r"\r\n|[\r\n ]"
# Keyword tokens are the maximal runs of Unicode letters, digits and underscores.
NON_WORD = r"[^\p{L}\p{N}_]+"
# The classifier's terms are the raw pieces between '@' signs.
MENTION_BREAK = "@"

# Deleted from every word token, in this order, before lower-casing.  The
# fourth entry is two apostrophes.  Order matters: "a'.'b" becomes "a''b".
WORD_DELETIONS = ["@", "#", ",", "''", ".", "?", "!", "-", "+", ":", "'s", "’s"]

# Size of the hashed feature space: five hex digits of MD5.
FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS


def _deletion_steps(deletions: list[str]) -> list[tuple[str, str]]:
    """Group runs of single-character deletions into one ``translate`` step.

    Deleting several single characters gives the same result in any order, so
    a run of them collapses into one pass; multi-character deletions stay
    separate ``replace`` steps at their place in the order.
    """
    steps: list[tuple[str, str]] = []
    for item in deletions:
        if len(item) == 1 and steps and steps[-1][0] == "translate":
            steps[-1] = ("translate", steps[-1][1] + item)
        elif len(item) == 1:
            steps.append(("translate", item))
        else:
            steps.append(("replace", item))
    return steps


_STEPS = _deletion_steps(WORD_DELETIONS)


def normalize_word(token: Column) -> Column:
    """Apply the ordered deletions to a token, then lower-case it."""
    out = token
    for kind, chars in _STEPS:
        if kind == "translate":
            out = F.translate(out, chars, "")
        else:
            out = F.replace(out, F.lit(chars), F.lit(""))
    return F.lower(out)


def word_tokens(text: Column) -> Column:
    """Split text at line breaks and single spaces, keeping empty tokens."""
    return F.split(text, WORD_BREAK, -1)


def line_pieces(text: Column) -> Column:
    """Split text into lines, keeping empty and trailing lines."""
    return F.split(text, LINE_BREAK, -1)


def mention_terms(text: Column) -> Column:
    """Split raw text at every '@'; pieces are unchanged, empty ones kept."""
    return F.split(text, MENTION_BREAK, -1)


def keyword_tokens(text: Column) -> Column:
    """Distinct maximal letter/digit/underscore runs of the lower-cased text."""
    return F.array_distinct(F.filter(F.split(F.lower(text), NON_WORD, -1), lambda t: t != ""))


def feature_of(term: Column, num_features: int = NUM_FEATURES) -> Column:
    """Hash a term into the feature space.

    The feature is the integer value of the first five hex digits of the MD5
    of the term's UTF-8 bytes (exactly 2^20 buckets), taken modulo
    ``num_features`` when that is smaller.  Unlike Python's ``hash`` it does
    not depend on the interpreter or a seed, so training and scoring agree on
    every executor and in any engine.
    """
    feature = F.conv(F.substring(F.md5(term), 1, 5), 16, 10).cast("long")
    if num_features < NUM_FEATURES:
        feature = F.pmod(feature, F.lit(num_features))
    return feature


def epoch_bucket(ts: Column, seconds: int) -> Column:
    """floor(epoch seconds / seconds), exact to the microsecond, zone-free."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def bucket_start(bucket: Column, seconds: int) -> Column:
    """Start instant of an epoch bucket."""
    return F.timestamp_micros(bucket * F.lit(seconds * 1_000_000))


def truncate_to(ts: Column, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    return bucket_start(epoch_bucket(ts, seconds), seconds)
