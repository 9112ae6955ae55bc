"""Column expressions for features, keys, scores and flags.

Batch jobs and the streaming scorer build their features from these same
expressions, so the two layers cannot drift apart.  Everything here is a
built-in Spark expression and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schema import SCORABLE_TYPES


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_scorable(type_col="type") -> Column:
    """True for the two scored types, compared exactly (case and spaces matter)."""
    return _c(type_col).isin(*SCORABLE_TYPES)


def txn_key(orig="nameOrig", dest="nameDest", step="step", amount="amount") -> Column:
    """Natural transaction key ``nameOrig|nameDest|step|amount``.

    The amount is written in plain notation with exactly two decimals
    (10000000.0 -> ``10000000.00``), going through a decimal so large values
    never turn into scientific notation.  Any null part makes the key null
    (``concat`` propagates nulls, unlike ``concat_ws``).
    """
    amount_text = _c(amount).try_cast("decimal(38,2)").cast("string")
    return F.concat(
        _c(orig),
        F.lit("|"),
        _c(dest),
        F.lit("|"),
        _c(step).cast("bigint").cast("string"),
        F.lit("|"),
        amount_text,
    )


def orig_balance_error(old="oldbalanceOrg", amount="amount", new="newbalanceOrig") -> Column:
    """``oldbalanceOrg - amount - newbalanceOrig``, left to right; null-propagating."""
    return _c(old) - _c(amount) - _c(new)


def dest_balance_error(old="oldbalanceDest", amount="amount", new="newbalanceDest") -> Column:
    """``oldbalanceDest + amount - newbalanceDest``, left to right; null-propagating."""
    return _c(old) + _c(amount) - _c(new)


def amount_to_balance_ratio(amount="amount", old="oldbalanceOrg") -> Column:
    """``amount / (oldbalanceOrg + 1)``; null when the divisor is 0 or a part is null."""
    return F.try_divide(_c(amount), _c(old) + F.lit(1.0))


def near_ratio(ratio: Column) -> Column:
    """``least(r, 1) / greatest(r, 1)``: 1 when the amount empties the balance; null without a ratio."""
    near = F.try_divide(F.least(ratio, F.lit(1.0)), F.greatest(ratio, F.lit(1.0)))
    return F.when(ratio.isNotNull(), near)


def iso_instant(text: Column) -> Column:
    """Time of an ISO-8601 text with date, time and offset; null for anything else."""
    whole = text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$")
    return F.when(whole, text.try_cast("timestamp"))


def flag_at(score: Column, threshold: float = 0.5) -> Column:
    """1 when the unrounded score reaches the threshold, else 0 (null gives 0)."""
    return F.coalesce((score >= F.lit(threshold)).cast("int"), F.lit(0))


def round_half_up(x: Column, places: int = 6) -> Column:
    """Round half away from zero to ``places`` decimals (Spark ``round``)."""
    return F.round(x, places)


def safe_rate(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when the divisor is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
