"""Approximate scores from a frequent-items sketch for each key.

Exact scores shuffle and keep one row for each pair of a key and a candidate.
Spark's ``approx_top_k`` keeps a sketch of bounded size for each key instead, and
sketches of different partitions merge, so a key with very many candidates needs
no more memory or traffic than the sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Candidates that a sketch tracks.  Its table then has 2048 places, which keeps every
#: score within 2 * 3.5 / 2048, or 0.35 %, of the sum of all scores of its key.
TRACKED = 1536


def sketched_scores(pairs: DataFrame, by: list[str], tracked: int = TRACKED) -> DataFrame:
    """``by..., dc, score`` from ``by..., dc, w, c``: about the sum of ``w * c`` for each candidate ``dc``.

    A candidate is a plain value or a fingerprint ``struct<f1, f2, nb>`` of integers.

    The sketch counts rows, not weights.  A weight is therefore counted by its binary
    digits, each in a sketch of its own; the errors add up to the same share of the
    total.  Candidates with scores below the error may be missing.
    """
    fingerprints = isinstance(pairs.schema["dc"].dataType, StructType)
    name = F.concat_ws(":", "dc.f1", "dc.f2", "dc.nb") if fingerprints else F.col("dc")
    weights = pairs.select(
        *by, name.alias("name"), (F.col("w") * F.col("c")).alias("weight")
    )
    digits = F.filter(F.sequence(F.lit(0), F.length(F.bin("weight")) - 1), lambda d: F.getbit("weight", d) == 1)
    counted = (
        weights.select(*by, "name", F.explode(digits).alias("digit"))
        .groupBy(*by, "digit")
        .agg(F.expr(f"approx_top_k(name, {tracked}, {tracked})").alias("found"))
        .select(*by, "digit", F.inline("found"))
    )
    found = counted.groupBy(*by, "item").agg(F.sum(F.expr("shiftleft(count, digit)")).alias("score"))
    if not fingerprints:
        return found.select(*by, F.col("item").alias("dc"), "score")
    part = F.split("item", ":")
    return found.select(*by, F.struct(*(part[i].cast("long").alias(f) for i, f in enumerate(("f1", "f2", "nb")))).alias("dc"), "score")
