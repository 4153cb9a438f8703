"""Finding all places in a graph that fit a small pattern of wanted and forbidden ties."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom import storage

Tie = tuple[str, str]


def join_order(wanted: Iterable[Tie]) -> list[Tie]:
    """The wanted ties in an order in which each one shares a name with those before it.

    A tie between two names that are already there only filters, so it comes before any
    that adds a name.  Among the others, names with more ties left come first.
    """
    left, order, known = list(dict.fromkeys(wanted)), [], set()
    weight = lambda tie: sum(name in other for other in left for name in tie)
    while left:
        near = [t for t in left if not known or known & set(t)]
        if not near:
            raise ValueError(f"the ties {left} have no name in common with {order}")
        tie = max(near, key=lambda t: (known >= set(t), weight(t)))
        left.remove(tie)
        order.append(tie)
        known |= set(tie)
    return order


def find_motif(ties: DataFrame, wanted: Iterable[Tie], forbidden: Iterable[Tie] = ()) -> DataFrame:
    """One row for every way to fill the pattern with different vertices, one column per name.

    ``ties`` has ``(src, dst)``; repeats and self-ties change nothing.  ``wanted`` and
    ``forbidden`` list ties ``(from, to)`` between names, such as ``[("a", "b")]``.  Names
    must hang together by wanted ties.

    1. Each wanted tie starts with the ties that can fill it: those without a forbidden
       tie between the same two vertices, and whose ends have all kinds of ties that the
       pattern wants there.  A hub that only receives ties drops out here.
    2. They are joined in :func:`join_order`.  A forbidden tie is applied as soon as both
       of its names are there.
    """
    wanted, forbidden = list(dict.fromkeys(wanted)), list(dict.fromkeys(forbidden))
    names = list(dict.fromkeys(name for tie in wanted for name in tie))
    if not wanted or any(a == b for a, b in wanted) or set(wanted) & set(forbidden) or {n for t in forbidden for n in t} - set(names):
        raise ValueError("a pattern needs wanted ties between different names, and forbids others between the same names")
    spark = ties.sparkSession
    ties = storage.materialize(spark, ties.where("src <> dst").select("src", "dst").distinct(), "ties")
    between = lambda tie: ties.select(F.col("src").alias(tie[0]), F.col("dst").alias(tie[1]))
    ends = {}

    def candidates(tie: Tie) -> DataFrame:
        rows = between(tie)
        for other in forbidden:
            if set(other) == set(tie):
                rows = rows.join(between(other), list(other), "left_anti")
        for name in tie:
            for side in {("src", "dst")[t.index(name)] for t in wanted if name in t and t != tie}:
                if side not in ends:
                    ends[side] = storage.materialize(spark, ties.select(side).distinct(), "ends")
                rows = rows.join(ends[side].select(F.col(side).alias(name)), name, "left_semi")
        return rows

    open_ties = [t for t in forbidden if not any(set(t) == set(w) for w in wanted)]
    found, known = None, set()
    for tie in join_order(wanted):
        rows = candidates(tie)
        if found is None:
            found = rows
        else:
            found = found.join(rows, [n for n in tie if n in known])
            for new in set(tie) - known:
                for name in known - set(tie):
                    found = found.where(F.col(new) != F.col(name))
        known |= set(tie)
        for other in [t for t in open_ties if set(t) <= known]:
            found = found.join(between(other), list(other), "left_anti")
            open_ties.remove(other)
    return found.select(*names)
