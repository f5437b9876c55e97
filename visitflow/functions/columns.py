"""Column expressions shared by the jobs.

Everything here builds built-in Spark expressions, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitflow.schemas import STEP_BUCKETS, VISIT_BUCKETS

DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: Column | str) -> Column:
    """A `yyyy-MM-dd` text as a DATE; null for any other layout or an impossible day."""
    c = _col(c)
    return F.when(c.rlike(DATE_SHAPE), c.try_cast("date"))


def strict_time(c: Column | str) -> Column:
    """A `yyyy-MM-dd H:mm:ss` text (one- or two-digit hour) as TIMESTAMP_NTZ, else null."""
    c = _col(c)
    return F.when(c.rlike(TIME_SHAPE), c.try_cast("timestamp_ntz"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from one zoneless time to another, whatever the session's time zone."""
    return (_col(end) - _col(start)).cast("interval second").cast("bigint")


def list_items(c: Column | str) -> Column:
    """Items of a comma list after dropping one leading and one trailing comma.

    An empty list (the empty string, or only the dropped commas) gives null.
    """
    c = _col(c)
    trimmed = F.regexp_replace(F.regexp_replace(c, "^,", ""), r",\z", "")
    return F.when(trimmed != "", F.split(trimmed, ",", -1))


DIGIT_LIST = r"^[0-9]+(,[0-9]+)*\z"
#: What no plain list of short ids holds. The few lists that do are looked at item by item.
UNUSUAL = r"[^0-9,]|,,|[0-9]{19}"


def id_list_ok(c: Column | str) -> Column:
    """True when every item of a comma list is a BIGINT written in digits only."""
    c = _col(c)
    trimmed = F.regexp_replace(c, r"^,|,\z", "")
    # The search gives null, not false, if an item did not fit a BIGINT and so became null.
    fits = F.array_contains(F.split(trimmed, ",", -1).try_cast("array<bigint>"), F.lit(-1)).isNotNull()
    return F.coalesce(~c.rlike(UNUSUAL) | (trimmed == "") | (trimmed.rlike(DIGIT_LIST) & fits), F.lit(True))


def id_list(c: Column | str) -> Column:
    """A comma list of ids as ARRAY<BIGINT>, in written order, repeats kept."""
    return F.transform(list_items(c), lambda x: x.try_cast("bigint"))


def visit_bucket(seconds: Column | str) -> Column:
    """Label of the duration bucket; null for a zero-second visit."""
    return _bucket(_col(seconds), VISIT_BUCKETS)


def step_bucket(steps: Column | str) -> Column:
    """Label of the depth bucket of an action count."""
    return _bucket(_col(steps), STEP_BUCKETS)


def _bucket(value: Column, buckets) -> Column:
    expr = None
    for label, lo, hi in buckets:
        cond = value >= lo if hi is None else value.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def hundredths(num: Column | str, den: Column | str) -> Column:
    """round(100 * num / den) half-up, in exact integer arithmetic; null when den is 0.

    floor((200 * num + den) / (2 * den)) is the rounded value for non-negative operands,
    and stays exact where a double-based round would not (3/40 gives 8, not 7).
    """
    num, den = _col(num).cast("bigint"), _col(den).cast("bigint")
    return F.call_function("div", num * 200 + den, F.nullif(den * 2, F.lit(0)))


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den rounded half-up to two places on the exact fraction; null when den is 0."""
    return (hundredths(num, den) / F.lit(100.0)).cast("double")


def rate_text(num: Column | str, den: Column | str) -> Column:
    """The two-place ratio written in its shortest decimal form ('0.0', '0.5', '0.67', '12.0'), or 'null'."""
    h = hundredths(num, den)
    whole = F.call_function("div", h, F.lit(100)).cast("string")
    frac = h % 100
    text = (
        F.when(frac == 0, F.concat(whole, F.lit(".0")))
        .when(frac % 10 == 0, F.concat(whole, F.lit("."), F.call_function("div", frac, F.lit(10)).cast("string")))
        .otherwise(F.concat(whole, F.lit("."), F.lpad(frac.cast("string"), 2, "0")))
    )
    return F.coalesce(text, F.lit("null"))
