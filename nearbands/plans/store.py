"""Versioned on-disk index store.

An index lives under a root folder.  Every build writes a new version folder
``v-<utc timestamp>-<random>`` holding its tables (``signatures``,
``postings`` and any extra ones) and, last of all, ``params``: a JSON file
with the build parameters and the version name.  A version without
``params`` is unfinished and is never read, so a build that stops half-way
leaves the previous index live and a rerun simply writes a new version.
Readers take the newest finished version.

The root is taken from the session: ``spark.nearbands.store.dir`` when set,
otherwise a ``nearbands`` folder in the SQL warehouse directory, which on a
cluster is shared storage.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

STORE_CONF = "spark.nearbands.store.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Tasks that share the writing of one very frequent value.
SORTED_PARTS = 64


def store_root(spark: SparkSession) -> str:
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/nearbands"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder: the session's own, else one in the store root."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    target = configured or f"{store_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def new_version_name() -> str:
    now = time.time_ns() // 1_000_000
    return f"v-{time.strftime('%Y%m%dT%H%M%S', time.gmtime(now // 1000))}-{now % 1000:03d}-{uuid.uuid4().hex[:8]}"


@dataclass
class IndexVersion:
    path: str
    params: dict


class IndexStore:
    """A named index under the store root."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> "IndexStore":
        return cls(spark, f"{store_root(spark)}/{name}")

    # -- writing -----------------------------------------------------------
    def begin(self) -> str:
        return f"{self.path}/{new_version_name()}"

    def write_table(self, version: str, name: str, df: DataFrame, sort_by: str | None = None,
                    partition_by: list[str] | None = None, dealt: bool = False) -> None:
        """Write a table; with ``sort_by``, rows of one value lie together in at most ``SORTED_PARTS`` files.

        Pass ``dealt`` if they already lie in so few partitions.
        """
        out = df
        if sort_by and not dealt:
            part = F.pmod(F.xxhash64(*df.columns), F.lit(SORTED_PARTS))
            out = out.repartition(sort_by, part)
        if sort_by:
            out = out.sortWithinPartitions(*(partition_by or []), sort_by)
        writer = out.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{version}/{name}")

    def stage(self, version: str):
        """A function ``(name, df)`` that writes a table of a version and returns it as read back."""

        def write(name: str, df: DataFrame) -> DataFrame:
            self.write_table(version, name, df)
            return self.spark.read.schema(df.schema).parquet(f"{version}/{name}")

        return write

    def commit(self, version: str, params: dict) -> IndexVersion:
        """Write ``params`` last; from now on the version is readable."""
        record = dict(params)
        record["version"] = version.rsplit("/", 1)[-1]
        record["committed_at"] = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
        unfinished, params = self._file(f"{version}/_params"), self._file(f"{version}/params")
        files = params.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
        out = files.create(unfinished)
        out.write(bytearray(json.dumps(record, sort_keys=True), "utf-8"))
        out.close()
        if not files.rename(unfinished, params):
            raise OSError(f"cannot write {params}")
        return IndexVersion(version, record)

    def _file(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def write_index(self, signatures: DataFrame, flat_postings: DataFrame, params: dict,
                    extra: dict[str, DataFrame] | None = None) -> IndexVersion:
        """Write a complete index: signatures, flat postings, extras, then params."""
        version = self.begin()
        self.write_table(version, "signatures", signatures)
        self.write_table(version, "postings", flat_postings, sort_by="band")
        for name, df in (extra or {}).items():
            self.write_table(version, name, df)
        return self.commit(version, params)

    # -- reading -----------------------------------------------------------
    def latest(self) -> IndexVersion | None:
        try:
            found = (
                self.spark.read.text(f"{self.path}/v-*/params")
                .select(F.get_json_object("value", "$.version").alias("version"), "value")
                .orderBy(F.desc("version"))
                .limit(1)
                .collect()
            )
        except AnalysisException:
            return None
        if not found:
            return None
        return IndexVersion(f"{self.path}/{found[0].version}", json.loads(found[0].value))

    def finished(self) -> list[IndexVersion]:
        """All finished versions, oldest first (one small record each)."""
        try:
            found = self.spark.read.text(f"{self.path}/v-*/params").collect()
        except AnalysisException:
            return []
        records = sorted((json.loads(r.value) for r in found), key=lambda params: params["version"])
        return [IndexVersion(f"{self.path}/{params['version']}", params) for params in records]

    def require_latest(self) -> IndexVersion:
        v = self.latest()
        if v is None:
            raise FileNotFoundError(f"no finished index under {self.path}")
        return v

    def table(self, name: str, version: IndexVersion | None = None) -> DataFrame:
        v = version or self.require_latest()
        return self.spark.read.parquet(f"{v.path}/{name}")


def source_tag(folder: str) -> str:
    """Short stable tag of an input folder, so indexes of different inputs never mix."""
    import hashlib

    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]


def store_for(spark: SparkSession, kind: str, folder: str) -> IndexStore:
    return IndexStore.named(spark, f"{kind}/{source_tag(folder)}")
