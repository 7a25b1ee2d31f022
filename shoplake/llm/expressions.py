"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column that an expression names several times may be computed as often;
    a lambda's argument is not.
    """
    return F.transform(F.array(value), body)[0]


def count_kind(spans: Column, kind: int) -> Column:
    """How many structs in the array ``spans`` are of this ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written_spans(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Structs ``(start, kind, end, ...)`` as ``kind:start:end``, sorted, comma-joined.

    ``kinds`` has the name for each number in ``kind``.
    """
    names = F.array(*map(F.lit, kinds))
    written = F.transform(
        F.array_sort(spans),
        lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]),
    )
    return F.array_join(written, ",")


#: Neighbours that a running total adds up for every number anew.
_BLOCK = 64


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of ``numbers``, itself and all before it combined, beginning with 0.

    Blocks are combined first and then what is before a number in its block, since
    arrays can't grow by an element without being copied.
    """

    def fold(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda total, number: combine(total, number))

    def totals(numbers: Column) -> Column:
        last = F.floor((F.size(numbers) - 1) / _BLOCK).cast("int")
        blocks = F.transform(
            F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
            lambda b: fold(F.slice(numbers, b * _BLOCK + 1, F.lit(_BLOCK))),
        )
        return let(blocks, lambda blocks: let(
            F.transform(blocks, lambda _, b: fold(F.slice(blocks, F.lit(1), b))),
            lambda before: F.transform(numbers, lambda _, i: combine(
                F.get(before, F.floor(i / _BLOCK).cast("int")),
                fold(F.slice(numbers, i - i % _BLOCK + 1, i % _BLOCK + 1)),
            )),
        ))

    return let(numbers, totals)


def count_below(ascending: Column, limit: Column) -> Column:
    """How many numbers in the array ``ascending`` are less than ``limit``, by bisection."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(30))])
    return F.aggregate(
        F.filter(steps, lambda step: step <= F.size(ascending)),
        F.lit(0),
        lambda found, step: found
        + F.when(F.get(ascending, found + step - 1) < limit, step).otherwise(F.lit(0)),
    )
