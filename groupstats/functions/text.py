"""Scalar column expressions used when cleaning raw survey text.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values read as missing: the default missing-value tokens of the
# common CSV readers, compared exactly and with case.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "#NA", "#N/A", "#N/A N/A", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
]

# Ordered level lists of the study's categorical columns.
EXPERIENCE_LEVELS = ["Entry", "Mid", "Senior", "Executive"]
REMOTE_LEVELS = ["On-site", "Hybrid", "Remote"]
SIZE_LEVELS = ["S", "M", "L"]

# Seniority codes and what they decode to.
EXPERIENCE_CODES = {
    "EN": "Entry", "MI": "Mid", "SE": "Senior", "EX": "Executive",
    "JR": "Entry", "SR": "Senior",
}

# Decimal text: optional sign, digits with an optional fraction, optional
# exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c, tokens: list[str] = MISSING_TOKENS) -> Column:
    """True for null and for text equal to a missing token."""
    c = _col(c)
    return c.isNull() | c.isin(tokens)


def null_if_missing(c, tokens: list[str] = MISSING_TOKENS) -> Column:
    """The text unchanged, or null when it is a missing token."""
    c = _col(c)
    return F.when(~c.isin(tokens), c)


# Characters removed from both ends by :func:`strip`.
EDGE_CHARS = " \t\n\r\f\u000b"


def strip(c) -> Column:
    """Remove surrounding white space, tabs included (plain ``trim`` keeps tabs)."""
    return F.btrim(_col(c), F.lit(EDGE_CHARS))


def parse_number(c, allow_space: bool = True,
                 tokens: list[str] = MISSING_TOKENS) -> Column:
    """Read decimal text as a double; anything else becomes null.

    Only plain decimal notation is accepted: ``1e5`` and ``95.0e3`` are
    numbers, ``120,000``, ``95000d``, ``inf`` and ``NaN`` are not. A text
    that casts but overflows to infinity is also null, so every result is
    finite.
    """
    c = _col(c).cast("string")
    text = strip(c) if allow_space else c
    value = F.when(~c.isin(tokens) & text.rlike(NUMBER_PATTERN),
                   text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def remote_status(c) -> Column:
    """Band a remote-work percentage into On-site, Hybrid or Remote.

    The text is read as a finite decimal and rounded half to even, so 10.5
    is On-site and 89.5 Remote. There is no range check: -5 is On-site and
    250 Remote. Unreadable text is null.
    """
    v = F.bround(parse_number(c), 0)
    return (F.when(v <= 10, F.lit("On-site"))
             .when(v < 90, F.lit("Hybrid"))
             .when(v >= 90, F.lit("Remote")))


def title_case(c) -> Column:
    """Title-case like Python's ``str.title``.

    A cased letter that follows a non-letter, or starts the text, is upper
    case; other letters are lower case (``mid-level`` gives ``Mid-Level``).
    Spark's ``initcap`` only starts words at spaces, so the rule is applied
    character by character with ``transform``.
    """
    chars = F.split(_col(c), "")
    cased = r"[\p{Lu}\p{Ll}\p{Lt}]"

    def one(ch, i):
        prev = F.when(i > 0, F.element_at(chars, i))
        starts = prev.isNull() | ~prev.rlike(cased)
        return F.when(starts, F.upper(ch)).otherwise(F.lower(ch))

    return F.array_join(F.transform(chars, one), "")


def decode_experience(c, tokens: list[str] = MISSING_TOKENS) -> Column:
    """Decode a seniority code: strip, upper-case, map codes, else title-case.

    EN and JR give Entry, MI Mid, SE and SR Senior, EX Executive; any other
    text is title-cased (``lead`` gives ``Lead``). Missing tokens are null.
    """
    c = null_if_missing(c, tokens)
    key = F.upper(strip(c))
    mapping = F.create_map(*[F.lit(x) for kv in EXPERIENCE_CODES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, key), title_case(key))


def ordered_level(c, levels: list[str]) -> Column:
    """Keep a label only if it belongs to the declared levels, else null."""
    c = _col(c)
    return F.when(c.isin(levels), c)


def level_order(c, levels: list[str]) -> Column:
    """1-based position of a label in its declared levels (0 if absent)."""
    return F.array_position(F.array(*[F.lit(x) for x in levels]), _col(c))


def experience_level(c, tokens: list[str] = MISSING_TOKENS) -> Column:
    """Decoded seniority restricted to Entry, Mid, Senior and Executive.

    Title-casing a text gives one of the four levels exactly when its
    upper-case form is that level's name in capitals, so the level is one
    map lookup on the stripped upper-case text; the per-character
    title-casing of :func:`decode_experience` is not needed here.
    """
    keys = dict(EXPERIENCE_CODES)
    keys.update({lv.upper(): lv for lv in EXPERIENCE_LEVELS})
    mapping = F.create_map(*[F.lit(x) for kv in keys.items() for x in kv])
    return F.try_element_at(mapping, F.upper(strip(null_if_missing(c, tokens))))


def label_arms(ratio, remote_label: str = "Remote (100%)",
               onsite_label: str = "On-site (0%)") -> Column:
    """Label fully remote (100) and fully on-site (0) rows; others null."""
    r = _col(ratio)
    return F.when(r == 100, F.lit(remote_label)).when(r == 0, F.lit(onsite_label))
