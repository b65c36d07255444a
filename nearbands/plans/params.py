"""Parameter sets of the standard builds.

* The table build signs with ``k = 3`` words per shingle and the 20-function
  family ``demo_20``.
* The served build (files named by build requests) signs with ``k = 2`` and
  the 10-function family ``served_10``.
* Bands hold ``m = 3`` values; searches return ``K = 10`` neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from nearbands.functions.hashing import HashFamily, load_family


@dataclass(frozen=True)
class SigningParams:
    k: int
    param_set: str
    m: int = 3

    def family(self, hash_params: DataFrame) -> HashFamily:
        return load_family(hash_params, self.param_set)

    def record(self, family: HashFamily, **extra) -> dict:
        out = {
            "k": self.k,
            "n": family.n,
            "m": self.m,
            "param_set": self.param_set,
            "coefficients": [[a, b] for a, b in family.pairs],
        }
        out.update(extra)
        return out


TABLE_BUILD = SigningParams(k=3, param_set="demo_20")
SERVED_BUILD = SigningParams(k=2, param_set="served_10")
FIXED_3 = SigningParams(k=2, param_set="fixed_3")
ORDER_SETS = SigningParams(k=0, param_set="alt_20")
M = 3
TOP_K = 10
APPROX_K = 11
BAND_CAP = 1000
HOT_BANDS = 100
NEAR_DUPLICATE_JACCARD = 0.8
# Expected signature lengths; they let Spark compile the band expression.
# Signatures of any other length are still banded correctly.
TABLE_N = 20
SERVED_N = 10
STORED_N = 20
