"""Column expressions shared by the operators and jobs."""

from lodestar.functions.scalars import (
    empty_if_null,
    population_value,
    seeded_hash,
    ceil_div,
)

__all__ = ["empty_if_null", "population_value", "seeded_hash", "ceil_div"]
