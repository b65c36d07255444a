"""A stored index that grows by many small appends and stays quick to read.

Every append adds a *part*, the signatures and postings of its rows, and makes a
new version: a list of the parts that the index then consists of.  As soon as
``MERGE_AT`` parts have the same level they are rewritten as one part of the next
level, so a row is rewritten a few times in all and the number of parts grows
with the logarithm of the appends.  Versions that newer ones supersede are
removed, with the parts that only they need, except the last before the newest,
which running readers may still use.

Only folders that the same ``GrowingIndex`` wrote are ever removed; what an
earlier run left behind stays and is no part of the index any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearbands.operators.index import merge_postings, posting_lists, postings
from nearbands.plans.params import M, TABLE_BUILD, TABLE_N
from nearbands.plans.store import SORTED_PARTS, IndexStore, IndexVersion, new_version_name

#: Parts of one level that are merged into one of the next.
MERGE_AT = 8
#: Versions that stay readable, the newest included.
KEPT_VERSIONS = 2

SIGNATURES = "day date, key string, min_hashes array<bigint>"
POSTINGS = "day date, band string, key string, n bigint"


def utc_day(time: str) -> Column:
    return F.to_date(F.to_utc_timestamp(time, F.current_timezone()))


class GrowingIndex:
    """The index under a folder; one process at a time may append to it."""

    def __init__(self, spark: SparkSession, path: str, params: dict | None = None, merge_at: int = MERGE_AT):
        self.spark, self.store, self.merge_at = spark, IndexStore(spark, path), merge_at
        self.params = params or {}
        self.live = self.store.latest()
        self._written: list[IndexVersion] = []
        self._parts_written: list[str] = []

    # -- writing -----------------------------------------------------------
    def append(self, signed: DataFrame) -> None:
        """Add the appends of ``append, day, key, min_hashes`` one by one, in the order of their names.

        ``append`` names the append a row belongs to, in letters, digits and
        hyphens; one that is already there changes nothing.  However many there
        are, their rows are written together, divided by append.
        """
        base = f"parts/{new_version_name()}"
        new = signed.where(~F.col("append").isin(self._appends()))
        self._write(new, f"{base}/signatures", "key", ["append"])
        written = self.spark.read.schema(f"{SIGNATURES}, append string").parquet(f"{self.store.path}/{base}/signatures")
        flat = postings(written, "key", "min_hashes", M, scope=["append", "day"], n=TABLE_N)
        self._write(flat, f"{base}/postings", "band", ["append"])
        for (name,) in sorted(written.select("append").distinct().collect()):
            part = f"{base}/{{table}}/append={name}"
            self._parts_written.append(part)
            self._commit([*self._appends(), name], [*self._parts(), [part, 0]])
            self._merge()
            self._remove_superseded()

    def _appends(self) -> list[str]:
        return self.live.params["appends"] if self.live else []

    def _parts(self) -> list[list]:
        return self.live.params["parts"] if self.live else []

    def _write(self, df: DataFrame, table: str, sort_by: str, divided_by: list[str]) -> None:
        spread = F.pmod(F.xxhash64(sort_by), F.lit(SORTED_PARTS))
        rows = df.repartition(*divided_by, spread).sortWithinPartitions(*divided_by, sort_by)
        rows.write.partitionBy(*divided_by).parquet(f"{self.store.path}/{table}")

    def _commit(self, appends: list[str], parts: list[list]) -> None:
        self.live = self.store.commit(self.store.begin(), self.params | {"appends": appends, "parts": parts})
        self._written.append(self.live)

    def _merge(self) -> None:
        """Rewrite the last parts as one while ``merge_at`` of them have the same level."""
        while len(self._parts()) >= self.merge_at and len({level for _, level in self._parts()[-self.merge_at :]}) == 1:
            kept, small = self._parts()[: -self.merge_at], self._parts()[-self.merge_at :]
            part = f"parts/{new_version_name()}/{{table}}"
            self._parts_written.append(part)
            self._write(self._table("signatures", SIGNATURES, small), part.format(table="signatures"), "key", [])
            self._write(self._table("postings", POSTINGS, small), part.format(table="postings"), "band", [])
            self._commit(self._appends(), [*kept, [part, small[0][1] + 1]])

    def _remove_superseded(self) -> None:
        """Remove versions before the kept ones, then the parts that no kept one consists of."""
        old, self._written = self._written[:-KEPT_VERSIONS], self._written[-KEPT_VERSIONS:]
        for version in old:
            self._delete(version.path)
        needed = {part for version in self._written for part, _ in version.params["parts"]}
        for part in [p for p in self._parts_written if p not in needed]:
            for table in ("signatures", "postings"):
                self._delete(f"{self.store.path}/{part.format(table=table)}")
            self._parts_written.remove(part)

    def _delete(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)

    # -- reading -----------------------------------------------------------
    def _table(self, name: str, schema: str, parts: list[list] | None = None) -> DataFrame:
        paths = [f"{self.store.path}/{part.format(table=name)}" for part, _ in (self._parts() if parts is None else parts)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def signatures(self) -> DataFrame:
        """``day, key, min_hashes`` of every row."""
        return self._table("signatures", SIGNATURES)

    def postings(self) -> DataFrame:
        """The flat index ``band, key, n``."""
        return merge_postings(self._table("postings", POSTINGS))

    def lists(self) -> DataFrame:
        """The index in list form: ``band, keys, n_entries``."""
        return posting_lists(self.postings())

    def history(self) -> DataFrame:
        """What the index held after each day, if days were appended in order: ``day, n_rows, n_bands, max_entries``.

        Rows keep their day when parts are merged, so versions that are gone are counted too.
        """
        per_day = self._table("postings", POSTINGS).groupBy("band", "day").agg(F.sum("n").alias("n"))
        so_far = Window.partitionBy("band").orderBy("day")
        grown = per_day.select("day", F.sum("n").over(so_far).alias("entries"), F.row_number().over(so_far).alias("nth"))
        bands = grown.groupBy("day").agg(F.count(F.when(F.col("nth") == 1, 1)).alias("new_bands"), F.max("entries").alias("most"))
        rows = self.signatures().groupBy("day").agg(F.count(F.lit(1)).alias("new_rows"))
        days = Window.orderBy("day")  # one row for each day
        return rows.join(bands, "day").select(
            "day", F.sum("new_rows").over(days).alias("n_rows"), F.sum("new_bands").over(days).alias("n_bands"),
            F.max("most").over(days).cast("bigint").alias("max_entries"),
        )


def index_params(hash_params: DataFrame) -> dict:
    return TABLE_BUILD.record(TABLE_BUILD.family(hash_params))
