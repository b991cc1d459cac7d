"""Scalar column expressions built from Spark's own functions.

All of these stay inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing spaces or tabs, then 1 to 18 ASCII digits. ``\z`` is the
# true end of input (``$`` would also accept a final line break).
_POPULATION_PATTERN = r"^[ \t]*([0-9]{1,18})[ \t]*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def population_value(c) -> Column:
    """The integer a raw population field holds, or NULL when it is not valid.

    Valid means 1 to 18 ASCII digits once surrounding spaces and tabs are
    removed; ``'12345.0'``, ``'1,234'``, ``'n/a'`` and ``'-1'`` are not.
    """
    digits = F.regexp_extract(_col(c), _POPULATION_PATTERN, 1)
    return F.when(digits != "", digits.cast("bigint"))


def population_problem(c) -> Column:
    """``'missing'``, ``'malformed'`` or NULL (valid) for a raw population."""
    raw = _col(c)
    stripped = F.regexp_replace(raw, r"^[ \t]+|[ \t]+\z", "")
    return (F.when(raw.isNull() | (stripped == ""), F.lit("missing"))
            .when(population_value(raw).isNull(), F.lit("malformed")))


def empty_if_null(c) -> Column:
    """Treat a NULL text key as the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def seeded_hash(*parts) -> Column:
    """A 60-bit integer from the MD5 of the parts joined by ``':'``.

    Used for reproducible random draws: the value depends only on the parts,
    never on partitioning or task order.
    """
    text = F.concat_ws(":", *[p if isinstance(p, Column) else F.lit(str(p)) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def ceil_div(a, b: int) -> Column:
    """Integer ceiling of ``a / b`` for non-negative ``a``."""
    return F.floor((_col(a) + (b - 1)) / b).cast("bigint")
