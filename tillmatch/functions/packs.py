"""Pack sizes stated in product texts, as exact whole grams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmatch.functions.text import WHITESPACE, _col

# A number with an optional decimal mark, then kilograms or grams, with no letter or digit after the unit.
PACK = rf"([0-9]+)(?:[.,]([0-9]+))?{WHITESPACE}*(kg|gr|g)(?![\p{{L}}\p{{Nd}}])"


def pack_grams(text: Column | str) -> Column:
    """Grams of the first pack size in ``text``, halves rounded up; null without one or beyond a long.

    ``50KG``, ``(50 Kg)`` and ``50000 gr`` all give 50000.  Digits are shifted as text, so nothing is lost to
    floating point.
    """
    low = F.lower(_col(text))
    whole, part, unit = (F.regexp_extract(low, PACK, i) for i in (1, 2, 3))
    shift = F.when(unit == "kg", 3).otherwise(0)
    digits = F.concat(whole, F.when(unit == "kg", F.rpad(F.substring(part, 1, 3), 3, "0")).otherwise(""))
    half = F.substr(part, shift + 1, F.lit(1)) >= "5"
    return F.when(unit != "", F.try_add(F.expr("0L") + digits.try_cast("long"), half.cast("long")))
