"""Text parsing expressions for the raw recording files.

All helpers return JVM-side ``Column`` expressions (regular expressions,
string slicing, casts); nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattsight.functions.complex import cplx

TICKS_PER_SECOND = 10_000_000

# A decimal or exponent-form number without sign.
_NUM = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# A complex literal a+bi / a-bi: optional sign on a, the sign of b separates
# the parts, and a final i closes the literal.
COMPLEX_LITERAL = rf"^([+-]?{_NUM})([+-]{_NUM})i$"
# Six such literals between commas, with blanks around them and one trailing comma allowed.
COMPLEX_LINE = "^ *" + " *, *".join([rf"([+-]?{_NUM})([+-]{_NUM})i"] * 6) + " *(?:, *)?$"
# Decimal seconds: sign, integer digits, an optional fraction.
DECIMAL_SECONDS = r"^([+-]?)([0-9]+)(?:\.([0-9]*))?$"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def trim_blanks(x) -> Column:
    """Remove leading and trailing blanks."""
    return F.trim(_c(x))


def split_fields(line, trailing: str = "one") -> Column:
    """Split a line on every comma and trim blanks around each field.

    ``trailing`` says what happens to empty fields at the end of the line:
    ``"one"`` drops a single trailing empty field (a line ending in a comma),
    ``"all"`` drops every trailing empty field, ``"keep"`` keeps them.
    """
    line = _c(line)
    if trailing == "all":
        stripped = F.regexp_replace(line, r"[ ,]+$", "")
        return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
            F.transform(F.split(stripped, ","), trim_blanks)
        )
    fields = F.transform(F.split(line, ","), trim_blanks)
    if trailing == "keep":
        return fields
    return F.when(
        (F.size(fields) > 1) & (F.element_at(fields, -1) == ""),
        F.slice(fields, 1, F.size(fields) - 1),
    ).otherwise(fields)


def fixed_fields(line, n: int, already_split: bool = False) -> tuple[Column, list[Column]]:
    """(ok width, the first ``n`` trimmed fields) of a comma-separated line.

    The width is right when the line has ``n`` fields, or ``n + 1`` whose last
    is blank (one trailing comma).  Positional access keeps the expression
    inside whole-stage code generation.
    """
    parts = _c(line) if already_split else F.split(_c(line), ",")
    size = F.size(parts)
    width_ok = (size == n) | ((size == n + 1) & (F.trim(F.try_element_at(parts, F.lit(n + 1))) == ""))
    return width_ok, [F.trim(F.try_element_at(parts, F.lit(k + 1))) for k in range(n)]


def numbers_in(text, pattern: str, groups: int) -> Column:
    """What the groups of ``pattern`` capture in ``text``, as an array; null when it does not match.

    One pass of the pattern rewrites the text to its groups, which a plain split
    then parts.  A pattern must match some text outside its groups.
    """
    text = _c(text)
    rewritten = F.regexp_replace(text, pattern, ",".join(f"${k + 1}" for k in range(groups)))
    return F.when(rewritten != text, F.split(rewritten, ","))


def complex_parts(s) -> tuple[Column, Column]:
    """(re, im) of a literal ``a±bi``; both null when it is not one."""
    parts = numbers_in(s, COMPLEX_LITERAL, 2)
    return parts[0].try_cast("double"), parts[1].try_cast("double")


def parse_complex(s) -> Column:
    """Parse a literal ``a±bi`` into ``struct<re, im>``; null when it is not one."""
    r, i = complex_parts(s)
    return F.when(r.isNotNull() & i.isNotNull(), cplx(r, i))


def seconds_to_ticks(s) -> Column:
    """Decimal seconds text -> ``struct<ticks: bigint, exact: boolean>``.

    The conversion works on the digits, so it is exact: no binary or decimal
    rounding.  ``exact`` is false when the text is not a decimal number or is
    not a whole number of 100-ns ticks (a non-zero digit after the seventh
    decimal), or if its ticks do not fit in 64 bits; ``ticks`` is null then.
    """
    s = _c(s)
    syntax = s.rlike(DECIMAL_SECONDS)
    negative = s.startswith("-")
    body = F.ltrim(s, F.lit("+-"))
    whole = F.substring_index(body, ".", 1)
    frac = F.when(body.contains("."), F.substring_index(body, ".", -1)).otherwise(F.lit(""))
    whole_ticks = syntax & (F.rtrim(F.substring(frac, F.lit(8), F.length(frac)), F.lit("0")) == "")
    magnitude = F.try_add(
        F.try_multiply(whole.try_cast("bigint"), F.lit(TICKS_PER_SECOND).cast("bigint")),
        F.rpad(F.substring(frac, 1, 7), 7, "0").try_cast("bigint"),
    )
    ticks = F.when(whole_ticks, F.when(negative, -magnitude).otherwise(magnitude))
    return F.struct(ticks.alias("ticks"), ticks.isNotNull().alias("exact"))


def integer_field(s) -> Column:
    """Text of an optionally signed integer that fits in 32 bits, else null."""
    s = _c(s)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))


def day_start_seconds(day) -> Column:
    """Epoch second of a recording start, taken after the last ``_`` of the day folder."""
    return F.regexp_extract(_c(day), r"_([0-9]+)$", 1).try_cast("bigint")
