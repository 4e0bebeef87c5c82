"""Deterministic stand-in draws.

Every "random" value is a hash of a seed, the row's business key and a salt,
so a draw does not depend on partitioning, row order or retries: a lost task
recomputes exactly the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
_TWO_32 = float(2 ** 32)


def uniform(*keys: Column | str, salt: str, seed: int = SEED) -> Column:
    """Uniform value in [0, 1) from the hash of (seed, salt, keys)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(seed), F.lit(salt), *cols)
    return F.pmod(h, F.lit(2 ** 32)).cast("double") / F.lit(_TWO_32)


def integer(lo: int, hi: int, *keys: Column | str, salt: str, seed: int = SEED) -> Column:
    """Integer uniform in [lo, hi]."""
    return (F.lit(lo) + F.floor(uniform(*keys, salt=salt, seed=seed) * (hi - lo + 1))).cast("int")


def weighted_choice(values: list, weights: list[float], *keys: Column | str, salt: str,
                    seed: int = SEED) -> Column:
    """Pick one of ``values`` with probabilities proportional to ``weights``."""
    total = float(sum(weights))
    u = uniform(*keys, salt=salt, seed=seed)
    expr = None
    acc = 0.0
    for value, w in zip(values[:-1], weights[:-1]):
        acc += w / total
        expr = F.when(u < acc, F.lit(value)) if expr is None else expr.when(u < acc, F.lit(value))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)


def pick(pool: list[str], *keys: Column | str, salt: str, seed: int = SEED) -> Column:
    """Pick an element of a literal list by hash."""
    arr = F.array(*[F.lit(p) for p in pool])
    idx = F.floor(uniform(*keys, salt=salt, seed=seed) * len(pool)).cast("int") + 1
    return F.element_at(arr, idx)
