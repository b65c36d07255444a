"""Library entry points: build an index from any corpus, search it by key.

``build_index`` signs a ``(key, text)`` DataFrame and writes a new index
version (signatures, flat band postings, then the parameters).
``neighbors_of`` reads the newest finished version and returns the ranked
neighbours of the given keys; ``m`` comes from the index itself, so build and
search can never disagree on the band width.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbands.functions.hashing import HashFamily
from nearbands.operators.index import postings
from nearbands.operators.search import neighbor_lists, query_profile, top_neighbors
from nearbands.operators.signatures import sign_texts
from nearbands.plans.store import SORTED_PARTS, IndexStore, IndexVersion


def build_index(
    store: IndexStore,
    corpus: DataFrame,
    family: HashFamily,
    k: int = 3,
    m: int = 3,
    key_col: str = "key",
    text_col: str = "text",
    id_cols: Iterable[str] | None = None,
) -> IndexVersion:
    """Sign ``corpus`` and write it as a new index version.

    ``id_cols`` must identify rows (defaults to the key and a digest of the
    text, so exact repeats of a row collapse into one signature row each).
    Null keys are rejected.  Every row is indexed, rows without shingles too.
    """
    if corpus.where(F.col(key_col).isNull()).limit(1).count():
        raise ValueError("the corpus has rows with a null key")
    rows = corpus.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
    if id_cols is None:
        rows = rows.withColumn("_text_sha256", F.sha2("text", 256))
        ids = ["key", "_text_sha256"]
    else:
        rows = corpus.select(*id_cols, F.col(key_col).alias("key"), F.col(text_col).alias("text"))
        ids = list(id_cols)
    sigs = sign_texts(rows, "text", k, family, id_cols=ids, carry_cols=["key"]).select("key", "min_hashes")
    version = store.begin()
    store.write_table(version, "signatures", sigs)
    written = store.spark.read.parquet(f"{version}/signatures")
    flat = postings(written, "key", "min_hashes", m, n=family.n, parts=SORTED_PARTS)
    store.write_table(version, "postings", flat, sort_by="band", dealt=True)
    return store.commit(
        version,
        {"k": k, "n": family.n, "m": m, "param_set": family.name, "coefficients": [[a, b] for a, b in family.pairs]},
    )


def neighbors_of(
    spark: SparkSession,
    store: IndexStore,
    keys: DataFrame | Iterable[str],
    k: int = 10,
    nested: bool = False,
) -> DataFrame:
    """Top-``k`` neighbours of stored keys from the newest index version.

    ``keys`` is a list of keys or a DataFrame with a ``key`` column.  Unknown
    keys give no rows.  With ``nested`` the result is one row per known key,
    ``key, neighbors, json``, where keys that match only themselves get an
    empty list.
    """
    version = store.require_latest()
    m = int(version.params["m"])
    if not isinstance(keys, DataFrame):
        keys = spark.createDataFrame([(key,) for key in keys], "key string")
    wanted = keys.select("key").distinct()
    sigs = store.table("signatures", version)
    qrows = sigs.join(wanted, "key", "left_semi")
    ranked = top_neighbors(query_profile(qrows, "key", "min_hashes", m, n=int(version.params["n"])), store.table("postings", version), k)
    if nested:
        return neighbor_lists(qrows.select("key").distinct(), ranked)
    return ranked.select(F.col("q").alias("key"), F.col("d").alias("neighbor"), "score", "rank")
