"""Loss distributions against full enumeration of small books and simulation-free checks of large ones."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from lendscope.operators.loss_distribution import loss_distribution
from lendscope.plans.portfolio_loss import portfolio_loss_distribution

LEVELS = {"q50": 0.5, "q99": 0.99, "q999": 0.999}


def _enumerated(book: list[tuple[float, float]]) -> tuple[float, float, list[float]]:
    outcomes: dict[float, float] = {}
    for hits in itertools.product([0, 1], repeat=len(book)):
        total = round(sum(a for hit, (_, a) in zip(hits, book) if hit), 6)
        outcomes[total] = outcomes.get(total, 0) + math.prod(p if hit else 1 - p for hit, (p, _) in zip(hits, book))
    mean = sum(x * w for x, w in outcomes.items())
    std = math.sqrt(sum((x - mean) ** 2 * w for x, w in outcomes.items()))
    found = []
    for level in LEVELS.values():
        reached = 0.0
        for x in sorted(outcomes):
            reached += outcomes[x]
            if reached >= level - 1e-9:
                found.append(x)
                break
    return mean, std, found


def _distribution(spark, books: dict[int, list[tuple]]) -> dict[int, tuple]:
    rows = [(k, *loan) for k, book in books.items() for loan in book]
    result = loss_distribution(spark.createDataFrame(rows, "book int, chance double, amount double"), "book", LEVELS)
    return {r.book: r for r in result.collect()}


def test_small_books_match_full_enumeration(spark):
    chance = random.Random(3)
    books = {k: [(round(chance.choice([0.01, 0.0001, 0.2, 0.5, 0.97, 1.0, chance.random()]), 4), round(10 ** chance.uniform(1, 5), 2))
                 for _ in range(chance.randint(1, 11))] for k in range(25)}
    books[100] = [(0.01, 500.0)]
    books[101] = [(0.05, 100.0)] * 12
    found = _distribution(spark, books)
    for k, book in books.items():
        mean, std, quantiles = _enumerated(book)
        assert found[k].expected_loss == pytest.approx(mean) and found[k].loss_std == pytest.approx(std, abs=1e-6)
        for name, expected in zip(LEVELS, quantiles):
            assert abs(found[k][name] - expected) <= 0.05 * std + 1e-6, (k, name)


def test_certain_and_missing_losses(spark):
    found = _distribution(spark, {1: [(1.0, 30.0), (1.7, 12.0)], 2: [(None, 5.0), (0.5, None), (-1.0, 9.0)]})
    assert [tuple(found[1])[1:], tuple(found[2])[1:]] == [(2, 42.0, 0.0, 42.0, 42.0, 42.0), (3, 0.0, 0.0, 0.0, 0.0, 0.0)]


def test_large_even_book_is_binomial(spark):
    """20,000 equal loans with slightly different amounts, so that most fall between two steps."""
    n, p = 20_000, 0.03
    found = _distribution(spark, {1: [(p, 100 + k % 7 / 1000) for k in range(n)]})[1]
    log_chance = lambda j: math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1) + j * math.log(p) + (n - j) * math.log(1 - p)
    reached, quantiles = 0.0, {}
    for j in range(n):
        reached += math.exp(log_chance(j))
        for name, level in LEVELS.items():
            if reached >= level:
                quantiles.setdefault(name, 100.003 * j)
        if reached > 0.9995:
            break
    assert all(abs(found[name] - quantiles[name]) < 0.05 * found.loss_std for name in LEVELS)


def test_book_of_each_month(spark, sf01_dir):
    rows = portfolio_loss_distribution(spark, sf01_dir).collect()
    assert len(rows) == 71 and all(0 <= r.expected_loss and r.var_99 <= r.var_999 for r in rows)
