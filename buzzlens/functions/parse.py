"""Column expressions that read and write the stored text formats.

Stored tallies carry counts as text, stored word snapshots carry a word-count
dictionary as text, and the dashboard prints ratios as percent text.  Each
reader here is one built-in expression, so it runs vectorised on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ----------------------------------------------------------------- integers

# A count reads as an integer when, after optional surrounding white space, it
# is an optional sign followed by decimal digits only.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def read_long(text: Column) -> Column:
    """The 64-bit integer a text holds, else null (also on overflow)."""
    number = F.regexp_extract(text, r"[+-]?[0-9]+", 0)
    return F.when(text.rlike(INTEGER_TEXT), number.try_cast("bigint"))


# ---------------------------------------------------------------- datetimes

# The poster writes the batch time as 'YYYY-MM-DD HH:MM:SS', with a fraction of
# one to six digits when it is not zero.
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?$"


def read_utc_datetime(text: Column) -> Column:
    """The instant a posted datetime text names, read as UTC; else null."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+00:00")),
                                F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"))
    return F.when(text.rlike(DATETIME_TEXT), parsed)


# ------------------------------------------------- word-count dictionary text

# A stored snapshot decodes when it is a whole brace-enclosed, comma-separated
# list of key: integer pairs.  A key sits in single or double quotes and holds
# no backslash and no copy of its own quote.  The repeats are possessive: they never
# give back what they matched, so a text of any length needs no more stack.
_KEY = r"""(?:'[^'\\]*+'|"[^"\\]*+")"""
_PAIR = _KEY + r"\s*:\s*-?[0-9]+"
DICT_TEXT = r"^\s*\{\s*(?:" + _PAIR + r"(?:\s*,\s*" + _PAIR + r")*+)?+\s*\}\s*$"
_PAIR_PARTS = r"""('[^'\\]*'|"[^"\\]*")\s*:\s*(-?[0-9]+)"""


def keep_last_value(pairs: Column) -> Column:
    """Drop later repeats of a key, giving the kept entry the key's last value.

    Entries keep the position of the key's first occurrence, as a Python dict
    built from the pairs in order would.  The work is per row and bounded by
    the number of pairs in one snapshot.
    """
    def first_seen(entry: Column, i: Column) -> Column:
        return ~F.exists(F.slice(pairs, F.lit(1), i), lambda other: other["word"] == entry["word"])

    def last_count(entry: Column) -> Column:
        same = F.filter(pairs, lambda other: other["word"] == entry["word"])
        return F.element_at(same, -1)["cnt"]

    words = F.transform(pairs, lambda entry: entry["word"])
    return F.when(F.size(F.array_distinct(words)) == F.size(pairs), pairs).otherwise(
        F.transform(F.filter(pairs, first_seen), lambda entry: F.struct(
            entry["word"].alias("word"), last_count(entry).alias("cnt"))))


def decode_dict_text(text: Column) -> Column:
    """Decode dictionary text into an ordered array of distinct (word, cnt).

    Null when the text does not decode, including null text and counts beyond
    64 bits; an empty array for ``{}``.
    """
    keys = F.regexp_extract_all(text, F.lit(_PAIR_PARTS), 1)
    counts = F.regexp_extract_all(text, F.lit(_PAIR_PARTS), 2)
    pairs = F.transform(F.arrays_zip(keys.alias("k"), counts.alias("v")), lambda p: F.struct(
        p["k"].substr(F.lit(2), F.length(p["k"]) - 2).alias("word"),
        p["v"].try_cast("bigint").alias("cnt")))
    valid = text.rlike(DICT_TEXT) & F.forall(pairs, lambda p: p["cnt"].isNotNull())
    return F.when(valid, keep_last_value(pairs))


# The legacy reader swaps quote characters and then needs strict JSON: an
# object of string keys and integer values.  The swap is one simultaneous
# character mapping: '"' -> "'", "'" -> '"', '*' -> "'".
LEGACY_SWAP_FROM = "\"'*"
LEGACY_SWAP_TO = "'\"'"
_WS = r"[ \t\n\r]*"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_INT = r"-?(?:0|[1-9][0-9]*)"
_JSON_MEMBER = _JSON_STRING + _WS + ":" + _WS + _JSON_INT
JSON_INT_OBJECT = (r"^" + _WS + r"\{" + _WS + r"(?:" + _JSON_MEMBER + _WS + r"(?:," + _WS
                   + _JSON_MEMBER + _WS + r")*+)?+\}" + _WS + r"$")


def decode_dict_text_legacy(text: Column) -> Column:
    """Decode a snapshot the legacy way: swap quotes, then parse strict JSON.

    Returns an array of distinct (word, cnt) structs, a repeated key keeping
    its last value, or null when the swapped text is not a JSON object of
    integers (one apostrophe in one word loses the whole snapshot).
    """
    swapped = F.translate(text, LEGACY_SWAP_FROM, LEGACY_SWAP_TO)
    parsed = F.from_json(swapped, "map<string,bigint>")
    pairs = F.transform(F.map_entries(parsed), lambda e: F.struct(
        e["key"].alias("word"), e["value"].alias("cnt")))
    valid = swapped.rlike(JSON_INT_OBJECT) & parsed.isNotNull()
    return F.when(valid, keep_last_value(pairs))


# Characters Python prints raw in a string's repr are the printable ones; the
# others are escaped, code points without a character included.  Those among the pictographs
# and rare ideographs count as printable: the JVM's Unicode tables can be older than the data's emoji.
NON_PRINTABLE = (r"[\p{Cc}\p{Cf}\p{Cs}\p{Co}\p{Zl}\p{Zp}\p{Zs}\p{Cn}"
                 r"&&[^ ]&&[^\x{1F000}-\x{1FAFF}\x{20000}-\x{3FFFD}]]")


def _escape_char(c: Column) -> Column:
    code = F.ascii(c)
    hex_code = F.lower(F.hex(code))
    return (F.when(c == "\t", F.lit("\\t"))
            .when(c == "\n", F.lit("\\n"))
            .when(c == "\r", F.lit("\\r"))
            .when(~c.rlike(NON_PRINTABLE), c)
            .when(code < 0x100, F.concat(F.lit("\\x"), F.lpad(hex_code, 2, "0")))
            .when(code < 0x10000, F.concat(F.lit("\\u"), F.lpad(hex_code, 4, "0")))
            .otherwise(F.concat(F.lit("\\U"), F.lpad(hex_code, 8, "0"))))


def repr_key(word: Column) -> Column:
    """A word as Python prints a string key: quoted, non-printables escaped."""
    escaped = F.when(
        word.rlike(NON_PRINTABLE),
        F.array_join(F.transform(F.regexp_extract_all(word, F.lit("(?s)(.)"), 1), _escape_char), ""),
    ).otherwise(word)
    quote = F.when(word.contains("'"), F.lit('"')).otherwise(F.lit("'"))
    return F.concat(quote, escaped, quote)


def render_dict_text(pairs: Column) -> Column:
    """Render (word, cnt) structs as legacy dictionary text: {'a': 1, "b's": 2}."""
    items = F.transform(pairs, lambda p: F.concat(repr_key(p["word"]), F.lit(": "),
                                                  p["cnt"].cast("string")))
    return F.concat(F.lit("{"), F.array_join(items, ", "), F.lit("}"))


# -------------------------------------------------------------- percent text

def plain_double_text(value: Column) -> Column:
    """A double as the shortest decimal that reads back as the same value.

    Plain notation with at least one fractional digit, e.g. 50.0, 33.33333333333333, -0.00005.
    """
    text = F.abs(value).cast("string")  # very small and large values read 3.25E-4 and 1.0E8
    digits = F.regexp_replace(F.regexp_replace(text, "E.*$", ""), r"\.0$|\.", "")
    power = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    whole = F.rpad(digits, power + 1, "0")
    rest = F.substring(digits, power + 2, F.length(digits))
    plain = (F.when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits))
             .when(power > 0, F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest)))
             .otherwise(text))
    return F.when(value < 0, F.concat(F.lit("-"), plain)).otherwise(plain)


def positive_ratio(pos: Column, neg: Column) -> Column:
    """pos / (pos + neg), and 1.0 whenever neg is 0 (even with no data)."""
    return F.when(neg == 0, F.lit(1.0)).otherwise(F.try_divide(pos.cast("double"), (pos + neg).cast("double")))


def percent_point(pos: Column, neg: Column) -> Column:
    """The dashboard's percent text: '100%' when neg is 0, else ratio*100 + '%'."""
    ratio = positive_ratio(pos, neg)
    return F.when(neg == 0, F.lit("100%")).otherwise(
        F.concat(plain_double_text(ratio * F.lit(100.0)), F.lit("%")))
