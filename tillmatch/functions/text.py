"""Text normalization as Spark column expressions.

Every function here takes and returns a ``Column`` built only from built-in
functions, so the work stays inside whole-stage code generation and each
regular expression is compiled once per task.

Regular expressions are Java's.  Where the cleaning rules need Python's
Unicode classes, the classes are spelled out: ``\\p{Nd}`` for a decimal digit
and ``WHITESPACE`` for the characters Python counts as white space.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters that Python's str.isspace() and its regex \s accept:
# tab, line feed, vertical tab, form feed, carriage return, the four
# information separators, space, next line, no-break space, ogham space mark,
# en quad through hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITESPACE = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)

# A number inside a nutrient formula: digits, an optional point, an optional
# comma, more digits.  Separators between the three numbers of a formula.
NUM = r"\p{Nd}+\.?,?\p{Nd}*"
FORMULA_SEP = r"[×x+,. |\-]+"
# Three numbers joined by separators, rewritten as AxBxC by the cleaning rules.
FORMULA_TRIPLE = rf"({NUM}){FORMULA_SEP}({NUM}){FORMULA_SEP}({NUM})"
# A cleaned formula: NUM x NUM x+ NUM.
FORMULA_CLEAN = rf"{NUM}x{NUM}x+{NUM}"

# The ordered rules of the fine cleaning: each (pattern, replacement) replaces
# every match of the previous rule's output.  Lowercasing comes first and the
# white-space collapse last; neither is listed here.
FINE_RULES: tuple[tuple[str, str], ...] = (
    # pad each @, -, " and '
    (r"([@\-\"'])", " $1 "),
    # drop parentheses
    (r"[()]", ""),
    # pad each run of characters other than ASCII letters, digits, . , + - and space
    (r"([^a-zA-Z0-9.,+\- ]+)", " $1 "),
    # pad each + and ,
    (r"([+,])", " $1 "),
    # space between a letter and a following point
    (r"([a-z]+)(\.)", "$1 $2"),
    # space between letters and following digits
    (r"([a-zA-Z]+)([0-9]+)", "$1 $2"),
    # space between digits and following letters (a value and its unit)
    (r"(\p{Nd}+)([a-zA-Z]+)", "$1 $2"),
    # uniform formula separators: 16-16-16, 16.16.16, 16 x 16 x 16 -> 16x16x16
    (FORMULA_TRIPLE, "$1x$2x$3"),
)

# The coarse cleaning: pad every run of characters other than digits, point,
# comma and hyphen, collapse white space, then the last two fine rules.
COARSE_RULES: tuple[tuple[str, str], ...] = (
    (r"([^\p{Nd}.,\-]+)", " $1 "),
    (WHITESPACE + "+", " "),
    (r"(\p{Nd}+)([a-zA-Z]+)", "$1 $2"),
    (FORMULA_TRIPLE, "$1x$2x$3"),
)

# Default rewrite rules: pad each of . , - ( ) and put a space after every
# pair of consecutive digits, pairs taken left to right.
DEFAULT_REWRITE_RULES: tuple[tuple[str, str], ...] = (
    (r"([.,\-()])", " $1 "),
    (r"(\p{Nd}{2})", "$1 "),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def apply_rules(text: Column | str, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply ordered regex rewrite rules; each replaces all matches."""
    out = _col(text)
    for pattern, replacement in rules:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def collapse_whitespace(text: Column | str) -> Column:
    """Turn every run of white space into one space; edges are kept."""
    return F.regexp_replace(_col(text), WHITESPACE + "+", " ")


def clean_text(text: Column | str) -> Column:
    """Fine cleaning: lowercase, space out symbols and units, unify formulas.

    ``NPK 16-16-16`` becomes ``npk 16x16x16`` and ``Urea@50kg`` becomes
    ``urea @ 50 kg``.  Edge spaces survive; they count in later distances.
    """
    return collapse_whitespace(apply_rules(F.lower(_col(text)), FINE_RULES))


def clean_text_coarse(text: Column | str) -> Column:
    """Coarse cleaning: pads whole non-numeric runs, keeps parentheses."""
    return collapse_whitespace(apply_rules(F.lower(_col(text)), COARSE_RULES))


def alnum_text(clean: Column | str) -> Column:
    """Keep ASCII letters, digits and spaces; null when nothing but spaces is left.

    Spaces are not collapsed again, so removed symbols leave double spaces.
    """
    return F.when(_col(clean).rlike("[a-zA-Z0-9]"), F.regexp_replace(_col(clean), "[^a-zA-Z0-9 ]+", ""))


def name_prefix(clean: Column | str) -> Column:
    """The cleaned text before its first digit, as ASCII letters, digits and spaces, trimmed."""
    head = F.regexp_extract(_col(clean), r"^[^\p{Nd}]+", 0)
    return F.when(head.rlike("[a-zA-Z0-9]"), F.trim(F.regexp_replace(head, "[^a-zA-Z0-9 ]+", "")))


def extract_formula(clean: Column | str) -> Column:
    """First ``AxBxC`` nutrient formula in a cleaned text, else null."""
    return F.regexp_substr(_col(clean), F.lit(FORMULA_CLEAN))


def only_alnum_flag(raw: Column | str) -> Column:
    """True when the text has only ASCII letters, digits and spaces."""
    return ~_col(raw).rlike(r"[^a-zA-Z0-9 ]")


def only_alpha_flag(raw: Column | str) -> Column:
    """True when the text has only ASCII letters and spaces."""
    return ~_col(raw).rlike(r"[^a-zA-Z ]")


def compact_key(raw: Column | str) -> Column:
    """Lowercased text with every character but Unicode letters and decimal digits removed."""
    return F.regexp_replace(F.lower(_col(raw)), r"[^\p{L}\p{Nd}]", "")


def normalize_brand(brand: Column | str) -> Column:
    """Catalog brand as names are tagged with it: lowercase, ``/`` as a space."""
    return F.replace(F.lower(_col(brand)), F.lit("/"), F.lit(" "))


def normalize_type(kind: Column | str) -> Column:
    return F.lower(_col(kind))


def catalog_match_text(alnum: Column | str, brand: Column | str, kind: Column | str) -> Column:
    """SKU text, brand and type joined by spaces; null when any part is null."""
    return F.concat(_col(alnum), F.lit(" "), _col(brand), F.lit(" "), _col(kind))


def without_spaces(text: Column | str) -> Column:
    return F.replace(_col(text), F.lit(" "), F.lit(""))
