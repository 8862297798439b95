"""Exact, deterministic stratified splits of the resolved loans.

A split is defined by a few sampling-hash cutoffs per class. Once they are known, each loan is
assigned by a column expression, so the loans are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    get,
    isnull,
    lit,
    sort_array,
    when,
)

from lendwright.errors import TrainingError
from lendwright.functions.literals import typed_literal
from lendwright.operators.sampling import SEED, sampling_hash

CLASSES = (0, 1)
# The initial search radius around a cutoff's expected value is at least this many standard deviations.
_SEARCH_REACH = 6


def _lookup_by_class(values: Sequence[object], data_type: str) -> Column:
    return get(typed_literal(values, f"array<{data_type}>"), "target")


def class_sizes(labelled: DataFrame) -> tuple[int, ...]:
    """Return the counts of paid and defaulted loans."""
    sizes = labelled.agg(*(count_if(col("target") == target) for target in CLASSES))
    return tuple(sizes.first())


def balanced_class_weight(sizes: Sequence[int]) -> Column:
    """Return the balanced class weight for the given class sizes, or null for an empty class."""
    return _lookup_by_class(
        [sum(sizes) / (2 * size) if size else None for size in sizes], "double"
    )


def _class_cutoffs(
    labelled: DataFrame,
    sizes: Sequence[int],
    places: Sequence[Sequence[int]],
    seed: int,
) -> Mapping[tuple[int, int], int]:
    """Return the sampling hash at each 1-based rank in ``places``, keyed by (class, rank).

    Hashes are uniformly distributed, so the k-th smallest of n lies near k / n of the hash range.
    One scan counts the hashes below a narrow interval there and sorts only the O(sqrt(n)) hashes
    inside it. If the interval misses the rank, it is widened and the scan is retried.
    """
    hashes = labelled.select("target", sampling_hash(seed).alias("ticket"))

    def find_cutoff(target: int, rank: int, radius: float) -> Column:
        quantile = rank / sizes[target]
        margin = radius / (2 * math.sqrt(sizes[target]))
        low, high = (
            min(max(int((quantile + sign * margin) * 2**64), 0), 2**64 - 1) - 2**63
            for sign in (-1, 1)
        )
        class_hash = when(col("target") == target, col("ticket"))
        candidates = sort_array(
            collect_list(when(class_hash.between(low, high), class_hash))
        )
        return get(candidates, (rank - 1 - count_if(class_hash < low)).try_cast("int"))

    cutoff_keys = [
        (target, rank) for target in CLASSES for rank in places[target] if rank
    ]
    cutoffs, radius = {}, _SEARCH_REACH
    while missing := [key for key in cutoff_keys if cutoffs.get(key) is None]:
        if radius > 8 * math.sqrt(max(sizes)):
            raise TrainingError("the loans changed while they were being split")
        cutoffs.update(
            zip(
                missing,
                hashes.agg(*(find_cutoff(*key, radius) for key in missing)).first(),
            )
        )
        radius *= 4
    return cutoffs


@dataclass(frozen=True)
class HoldoutSplit:
    """A stratified train/test split. Each tuple is ordered (paid, defaulted)."""

    train_sizes: tuple[int, ...]
    test_sizes: tuple[int, ...]
    last_test_tickets: tuple[int | None, ...]
    seed: int

    def side(self) -> Column:
        """Return 'train' or 'test' for a loan with a ``target``, otherwise 'unlabelled'."""
        is_test = sampling_hash(self.seed) <= _lookup_by_class(
            self.last_test_tickets, "bigint"
        )
        return (
            when(isnull("target"), "unlabelled")
            .when(is_test, "test")
            .otherwise("train")
        )


def plan_holdout(
    labelled: DataFrame,
    test_divisor: int = 5,
    seed: int = SEED,
    sizes: Sequence[int] = (),
) -> HoldoutSplit:
    """Plan a stratified split that holds out ``1 / test_divisor`` of the loans, rounded up.

    Pass the class ``sizes``, if already known, to avoid an extra scan.
    """
    n_paid, n_defaults = sizes = sizes or class_sizes(labelled)
    n_loans = n_paid + n_defaults
    n_test = -(-n_loans // test_divisor)
    n_test_defaults = (
        (2 * n_test * n_defaults + n_loans) // (2 * n_loans) if n_loans else 0
    )
    test_sizes = (n_test - n_test_defaults, n_test_defaults)
    cutoffs = _class_cutoffs(labelled, sizes, [[size] for size in test_sizes], seed)
    return HoldoutSplit(
        train_sizes=(n_paid - test_sizes[0], n_defaults - test_sizes[1]),
        test_sizes=test_sizes,
        last_test_tickets=tuple(cutoffs.get(key) for key in zip(CLASSES, test_sizes)),
        seed=seed,
    )


def plan_folds(labelled: DataFrame, folds: int, seed: int = SEED) -> Column:
    """Return each loan's zero-based fold index. Within a class, fold sizes differ by at most one."""
    sizes = class_sizes(labelled)
    if min(sizes) < folds:
        raise TrainingError(
            f"{folds} folds need {folds} paid and {folds} defaulted loans; "
            f"there are {sizes[0]} and {sizes[1]}"
        )
    ranks = [[size * fold // folds for fold in range(1, folds)] for size in sizes]
    cutoffs = _class_cutoffs(labelled, sizes, ranks, seed)
    fold = lit(0)
    for boundary in zip(*ranks):
        fold_cutoffs = [cutoffs[key] for key in zip(CLASSES, boundary)]
        fold += (sampling_hash(seed) > _lookup_by_class(fold_cutoffs, "bigint")).cast(
            "int"
        )
    return fold
