"""Numeric column expressions: finite-value guards, safe ratios, decimal-text
parsing and number formatting.  All are built-in Spark expressions, so they
stay inside whole-stage code generation and behave the same with ANSI mode on
or off."""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INF = float("inf")


def finite_or_null(c: Column) -> Column:
    """The value when it is a finite double, else null (NaN and +/-inf become null).

    Spark orders NaN above every number, so ``abs(c) < inf`` is false for NaN
    and both infinities.  The input is referenced only twice, which keeps
    nested expressions small when the optimizer inlines them.
    """
    return F.when(F.abs(c) < F.lit(_INF), c)


def is_finite(c: Column) -> Column:
    """True for a finite non-null double; false for null, NaN and infinities."""
    return F.coalesce(F.abs(c) < F.lit(_INF), F.lit(False))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or either side is null or the result is not finite."""
    return finite_or_null(F.try_divide(num, den))


# ---------------------------------------------------------------------------
# Decimal text parsing
# ---------------------------------------------------------------------------


@functools.lru_cache(maxsize=1)
def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, by rule.

    Returns (from_chars, to_chars) for ``translate``.  ASCII 0-9 map to
    themselves and are left out.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


# Decimal number over ASCII digits: sign, digits with single underscores
# between them, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9](?:_?[0-9])*(?:\.(?:[0-9](?:_?[0-9])*)?)?|\.[0-9](?:_?[0-9])*)(?:[eE][+-]?[0-9](?:_?[0-9])*)?$"


def with_parsed_decimals(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Add one parsed double per entry of ``fields`` (output name -> text),
    by the rule of :func:`parse_decimal_text`.

    The parse runs in its own projection and the finiteness guard in the
    next, so each text goes through the regular expressions once.
    """
    raw = {f"__parsed_{i}": _parse_unchecked(text) for i, text in enumerate(fields.values())}
    staged = df.withColumns(raw)
    out = {name: finite_or_null(F.col(f"__parsed_{i}")) for i, name in enumerate(fields)}
    return staged.withColumns(out).drop(*raw)


def _parse_unchecked(c: Column) -> Column:
    src, dst = _decimal_digit_table()
    ascii_text = F.when(c.rlike("[^\\x00-\\x7F]"), F.translate(c, src, dst)).otherwise(c)
    matched = F.regexp_extract(ascii_text, f"(?U)^\\s*({DECIMAL_PATTERN[1:-1]})\\s*$", 1)
    return F.regexp_replace(matched, "_", "").try_cast("double")


def parse_decimal_text(c: Column) -> Column:
    """Parse typed text as a finite double, or null when it is not a decimal number.

    Every Unicode decimal digit is mapped to its ASCII digit (only texts
    holding a non-ASCII character need the mapping); the result, with white
    space of any kind around it, must match :data:`DECIMAL_PATTERN`
    (``regexp_extract`` gives '' otherwise, which the cast turns into null).
    Words such as ``nan`` and ``inf``, hex and thousands separators do not
    match.  Underscores are removed before the cast.  Values that overflow to
    infinity are null.  Many fields at once: :func:`with_parsed_decimals`.
    """
    return finite_or_null(_parse_unchecked(c))


# ---------------------------------------------------------------------------
# Formatting
# ---------------------------------------------------------------------------


_MIN_NORMAL = 2.2250738585072014e-308


def _subnormal_scientific(x: Column) -> Column:
    """Shortest round-trip ``%e`` text of a subnormal double (fewer than 15
    significant digits are exact there, so every precision is tried, shortest
    first); null for other values.  The candidates are one higher-order
    expression, evaluated only for subnormal values."""
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(16)),
        lambda p: F.call_function("format_string", F.concat(F.lit("%."), p.cast("string"), F.lit("e")), x),
    )
    exact = F.filter(candidates, lambda t: t.try_cast("double") == x)
    return F.when((F.abs(x) < F.lit(_MIN_NORMAL)) & (x != 0), F.try_element_at(exact, F.lit(1)))


def _scientific_to_plain(sci: Column) -> Column:
    """Turn Java ``%e`` text (``-d.ddde+XX``) into plain decimal text with no
    exponent, trailing zeros removed and at least one fractional digit."""
    negative = sci.startswith("-")
    body = F.regexp_replace(sci, "^-", "")
    mantissa = F.substring_index(body, "e", 1)
    exponent = F.substring_index(body, "e", -1).try_cast("int")
    raw_digits = F.regexp_replace(F.regexp_replace(mantissa, "\\.", ""), "0+$", "")
    digits = F.when(raw_digits == "", F.lit("0")).otherwise(raw_digits)
    int_len = F.when(raw_digits == "", F.lit(1)).otherwise(exponent + 1)
    n = F.length(digits)
    plain = (
        F.when(int_len <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -int_len), digits))
        .when(int_len >= n, F.concat(digits, F.repeat(F.lit("0"), int_len - n), F.lit(".0")))
        .otherwise(F.concat(digits.substr(F.lit(1), int_len), F.lit("."), digits.substr(int_len + 1, n)))
    )
    return F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), plain)


def with_plain_decimal_texts(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Add one text column per entry of ``fields`` (output name -> number),
    formatted as in :func:`plain_decimal_text`.

    Evaluated in stages (candidates, choice, digits, placement) so that each
    format runs once per value and the generated code stays small when many
    numbers are formatted together.
    """
    names = list(fields)
    t = {n: [f"__{k}_{i}" for k in ("x", "c15", "c16", "c17", "sci", "neg", "exp", "raw", "dig", "len")] for i, n in enumerate(names)}

    def col(n: str, k: int) -> Column:
        return F.col(t[n][k])

    # Most numbers have few digits: their cast text is the answer, and the formats below are not run for them.
    short = {n: F.col(f"__short_{i}") for i, n in enumerate(names)}
    df = df.withColumns({t[n][0]: finite_or_null(fields[n].cast("double")) for n in names})
    text = {n: col(n, 0).cast("string") for n in names}
    df = df.withColumns(
        {f"__short_{i}": F.when((F.length(text[n]) <= 16) & ~text[n].contains("E"), text[n]) for i, n in enumerate(names)}
    )
    df = df.withColumns(
        {
            t[n][j]: F.when(col(n, 0).isNotNull() & short[n].isNull(), F.format_string(f"%.{p - 1}e", col(n, 0)))
            for n in names
            for j, p in ((1, 15), (2, 16), (3, 17))
        }
    )
    df = df.withColumns(
        {
            t[n][4]: F.coalesce(
                _subnormal_scientific(col(n, 0)),
                F.when(col(n, 1).try_cast("double") == col(n, 0), col(n, 1))
                .when(col(n, 2).try_cast("double") == col(n, 0), col(n, 2))
                .otherwise(col(n, 3)),
            )
            for n in names
        }
    )
    df = df.withColumns(
        {
            **{t[n][5]: col(n, 4).startswith("-") for n in names},
            **{t[n][6]: F.substring_index(col(n, 4), "e", -1).try_cast("int") for n in names},
            **{
                t[n][7]: F.regexp_replace(
                    F.regexp_replace(F.substring_index(F.regexp_replace(col(n, 4), "^-", ""), "e", 1), "\\.", ""),
                    "0+$",
                    "",
                )
                for n in names
            },
        }
    )
    df = df.withColumns(
        {
            **{t[n][8]: F.when(col(n, 7) == "", F.lit("0")).otherwise(col(n, 7)) for n in names},
            **{t[n][9]: F.when(col(n, 7) == "", F.lit(1)).otherwise(col(n, 6) + 1) for n in names},
        }
    )
    out = {}
    for n in names:
        digits, int_len = col(n, 8), col(n, 9)
        size = F.length(digits)
        plain = (
            F.when(int_len <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -int_len), digits))
            .when(int_len >= size, F.concat(digits, F.repeat(F.lit("0"), int_len - size), F.lit(".0")))
            .otherwise(F.concat(digits.substr(F.lit(1), int_len), F.lit("."), digits.substr(int_len + 1, size)))
        )
        sign = F.when(col(n, 5), F.lit("-")).otherwise(F.lit(""))
        out[n] = F.when(short[n].isNotNull(), short[n]).when(col(n, 0).isNotNull(), F.concat(sign, plain))
    return df.withColumns(out).drop(*[x for n in names for x in t[n]], *[f"__short_{i}" for i in range(len(names))])


def plain_decimal_text(c: Column) -> Column:
    """Shortest decimal text that reads back as the same double, with at least
    one fractional digit and no exponent: 52.0, -122.23, 1234567.0.

    Candidates with 15, 16 and 17 significant digits are tried in that order;
    the first that reads back exactly is used.  For a normal double, if any
    text of 15 digits or fewer reads back exactly, the 15-digit rounding is
    that text padded with zeros, which are then dropped.  Subnormal doubles
    have less precision, so there every length is tried.  Null and non-finite give null.
    """
    x = finite_or_null(c.cast("double"))
    cands = [F.when(x.isNotNull(), F.format_string(f"%.{p - 1}e", x)) for p in (15, 16, 17)]
    chosen = F.coalesce(
        _subnormal_scientific(x),
        F.when(cands[0].try_cast("double") == x, cands[0])
        .when(cands[1].try_cast("double") == x, cands[1])
        .otherwise(cands[2]),
    )
    return F.when(x.isNotNull(), _scientific_to_plain(chosen))


def currency_text(c: Column, null_text: str | None = "$0.00") -> Column:
    """'$' with comma thousands separators and two decimals (half-even on the
    stored double).  Null gives ``null_text``."""
    return F.coalesce(F.concat(F.lit("$"), F.format_number(finite_or_null(c.cast("double")), 2)), F.lit(null_text))
