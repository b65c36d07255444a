"""Questions that groups of documents ask the whole corpus.

Whether a passage is repeated elsewhere cannot be told from one document, and
sending every window of every text with its place is costly.  Here documents
are dealt into groups of a few megabytes.  A group sends only hashes, sorted
into buckets; a bucket sees the hashes of all groups and answers in the order
in which it was asked, so an answer is a few bits and no places travel.  The
group works out the order again from its texts.

The texts are shuffled once: all passes over the groups read the same exchange.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 4 << 20
#: Text for which one bucket answers.
BUCKET_BYTES = 32 << 20
MESSAGE = "_group long, _bucket long, body binary"

#: What a group says: a bucket and anything that can be pickled.
Said = Iterable[tuple[int, Any]]


def _messages(group: int, said: Said) -> pa.Table:
    said = list(said)
    return pa.table(
        {
            "_group": pa.array([group] * len(said), pa.int64()),
            "_bucket": pa.array([b for b, _ in said], pa.int64()),
            "body": pa.array([pickle.dumps(x, 5) for _, x in said], pa.binary()),
        }
    )


def dealt(hashes: np.ndarray, n_buckets: int) -> list[tuple[int, np.ndarray]]:
    """The buckets that the hashes fall into, each with the indices of its hashes in order."""
    bucket = ((hashes >> np.uint64(1)) % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
    return [(k, order[a:b]) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]


def _texts(table: pa.Table) -> tuple[pa.Table, list[bytes]]:
    table = table.sort_by("_row")
    return table, table.column("text").to_pylist()


def _replies(table: pa.Table) -> dict[int, Any]:
    return {b: pickle.loads(x) for b, x in zip(table.column("_bucket").to_pylist(), table.column("body").to_pylist())}


def consult(
    docs: DataFrame,
    ask: Callable[[list[bytes], int], Said],
    answer: Callable[[list[Any]], list[Any]],
    ask_more: Callable[[list[bytes], int, dict[int, Any]], Said],
    answer_more: Callable[[list[Any]], list[Any]],
    conclude: Callable[[list[bytes], int, dict[int, Any]], dict[str, pa.Array]],
    columns: str,
    carry: list[str] = (),
) -> DataFrame:
    """Run the two rounds of questions and return ``doc_id``, ``columns`` and ``carried``.

    ``ask`` and ``ask_more`` get a group's texts and the number of buckets;
    ``answer`` and ``answer_more`` get what all groups said to one bucket and
    return a reply to each.  What ``ask_more`` says to a negative bucket comes
    back to its own group unread, as a note of what the first round found.
    ``conclude`` returns the result columns of the group's texts.  The columns
    named in ``carry`` travel as one struct, ``carried``, whatever their names.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_groups, n_buckets = total // GROUP_BYTES + 1, total // BUCKET_BYTES + 1
    carried = F.struct(*carry) if carry else F.lit(None).cast("boolean")
    rows = docs.select(
        F.monotonically_increasing_id().alias("_row"),
        "doc_id",
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
        carried.alias("carried"),
    ).withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(n_groups)))
    groups = rows.groupBy("_group")

    def first_pass(key, table):
        return _messages(key[0].as_py(), ask(_texts(table)[1], n_buckets))

    def second_pass(key, table, replies):
        if not len(table):
            return _messages(0, [])
        group = key[0].as_py()
        said = ask_more(_texts(table)[1], n_buckets, _replies(replies))
        return _messages(group, ((b if b >= 0 else -1 - group, x) for b, x in said))

    def answering(reply_to):
        def answer_bucket(key, table):
            if key[0].as_py() < 0:
                return table.set_column(1, "_bucket", pa.array([-1] * len(table), pa.int64()))
            replies = reply_to([pickle.loads(x) for x in table.column("body").to_pylist()])
            return table.set_column(2, "body", pa.array([pickle.dumps(x, 5) for x in replies], pa.binary()))

        return answer_bucket

    names = [c.strip().split()[0] for c in columns.split(",")]

    def last_pass(key, table, replies):
        table, texts = _texts(table)
        found = conclude(texts, n_buckets, _replies(replies))
        kept = table.select(["doc_id", "carried"])
        return pa.table([kept.column(0), *(found[c] for c in names), kept.column(1)], ["doc_id", *names, "carried"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {columns}, carried {rows.schema['carried'].dataType.simpleString()}"
    first = groups.applyInArrow(first_pass, MESSAGE).groupBy("_bucket").applyInArrow(answering(answer), MESSAGE)
    second = (
        groups.cogroup(first.groupBy("_group")).applyInArrow(second_pass, MESSAGE)
        .groupBy("_bucket").applyInArrow(answering(answer_more), MESSAGE)
    )
    result = groups.cogroup(second.groupBy("_group")).applyInArrow(last_pass, schema)
    return result if carry else result.drop("carried")
