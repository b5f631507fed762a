"""Helpers for longer column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and give it to ``use``, however often that refers to it."""
    return F.transform(F.array(value), use)[0]


def total(numbers: Column) -> Column:
    """The sum of an array of whole numbers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def running_sums(numbers: Column, block: int = 256) -> Column:
    """The sum up to each place of an array, in blocks, so that long arrays take no square of their length."""

    def part(values: Column, k: Column) -> Column:
        return F.slice(values, k * block + 1, F.lit(block))

    def sums(values: Column, before: Column) -> Column:
        return F.transform(values, lambda _, i: before + total(F.slice(values, F.lit(1), i + 1)))

    blocks = F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / block).cast("int"))
    totals = F.transform(blocks, lambda k: total(part(numbers, k)))
    joined = let(totals, lambda t: F.flatten(F.transform(blocks, lambda k: let(part(numbers, k), lambda v: sums(v, total(F.slice(t, F.lit(1), k)))))))
    return F.when(F.size(numbers) > 0, joined).otherwise(F.array().cast("array<long>"))
