"""Search and build request bodies.

Both endpoints receive JSON arrays.  A retried request repeats its whole row,
so each ``request_id`` is taken once.  Bodies that do not parse completely, or
whose elements have the wrong type, are rejected with a reason instead of
failing the job; the rejected rows are the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbands.functions.json_bodies import (
    element_texts,
    element_types,
    is_key_like_type,
    is_scalar_key_type,
    object_members,
    with_array_elements,
)

ACCEPTED = "accepted"
BAD_BODY = "bad_body"
BAD_ELEMENT = "bad_element"
BAD_ENTRY = "bad_entry"
MISSING_FILE = "missing_file"

_REQUEST_COLS = ["request_id", "received_at", "body"]


def once_per_request(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; retries are copies of the same row."""
    return requests.dropDuplicates(["request_id"])


def search_bodies(requests: DataFrame) -> DataFrame:
    """Classify search bodies.

    Returns ``request_id, received_at, body, status, keys`` where ``status`` is
    ``accepted``, ``bad_body`` (not a complete JSON array) or ``bad_element``
    (holds a null, an object or an array), and ``keys`` are the texts of the
    elements of an accepted body in body order (numbers and booleans stand for
    their JSON text).
    """
    elems = with_array_elements(once_per_request(requests), "body", "_elems", _REQUEST_COLS)
    typed = elems.select(*_REQUEST_COLS, "_elems", element_types(F.col("_elems")).alias("_types"))
    status = (
        F.when(F.col("_elems").isNull(), F.lit(BAD_BODY))
        .when(F.exists("_types", lambda t: ~F.coalesce(is_key_like_type(t), F.lit(False))), F.lit(BAD_ELEMENT))
        .otherwise(F.lit(ACCEPTED))
    )
    classified = typed.select(*_REQUEST_COLS, "_elems", status.alias("status"))
    return classified.select(
        *_REQUEST_COLS,
        "status",
        F.when(F.col("status") == ACCEPTED, element_texts(F.col("_elems"))).alias("keys"),
    )


def requested_keys(classified: DataFrame) -> DataFrame:
    """Distinct keys of each accepted search body with their first position.

    Returns ``request_id, received_at, key, first_pos``; keys compare exactly.
    """
    accepted = classified.where(F.col("status") == ACCEPTED)
    exploded = accepted.select("request_id", "received_at", F.posexplode("keys").alias("pos", "key"))
    return exploded.groupBy("request_id", "received_at", "key").agg(F.min("pos").cast("int").alias("first_pos"))


def build_bodies(requests: DataFrame) -> DataFrame:
    """Classify build bodies by their shape.

    Returns ``request_id, received_at, body, status, entries, n_entries``.
    ``entries`` is ``array<struct<key, document_path>>`` for well-formed
    bodies; ``status`` is ``bad_body``, ``bad_entry`` or (provisionally)
    ``accepted`` - missing files are checked against the file table later.
    ``n_entries`` is null for a bad body.
    """
    elems = with_array_elements(once_per_request(requests), "body", "_elems", _REQUEST_COLS)
    members = elems.select(
        *_REQUEST_COLS, "_elems", object_members(F.col("_elems"), ["key", "documentPath"]).alias("_m")
    )

    def entry_ok(m):
        # A missing member has no type; the check is then false, not unknown.
        return F.coalesce(
            m["_t"].startswith("OBJECT") & is_scalar_key_type(m["key_t"]) & is_scalar_key_type(m["documentPath_t"]),
            F.lit(False),
        )

    status = (
        F.when(F.col("_elems").isNull(), F.lit(BAD_BODY))
        .when(F.exists("_m", lambda m: ~entry_ok(m)), F.lit(BAD_ENTRY))
        .otherwise(F.lit(ACCEPTED))
    )
    entries = F.transform("_m", lambda m: F.struct(m["key"].alias("key"), m["documentPath"].alias("document_path")))
    return members.select(
        *_REQUEST_COLS,
        status.alias("status"),
        F.when(status == ACCEPTED, entries).alias("entries"),
        F.size("_elems").cast("bigint").alias("_n"),
    ).select(
        *_REQUEST_COLS, "status", "entries",
        F.when(F.col("status") != BAD_BODY, F.col("_n")).cast("bigint").alias("n_entries"),
    )


def manifest_entries(classified: DataFrame) -> DataFrame:
    """Entries of well-formed build bodies: ``request_id, received_at, position, key, document_path``."""
    return classified.where(F.col("status") == ACCEPTED).select(
        "request_id",
        "received_at",
        F.posexplode("entries").alias("position", "entry"),
    ).select(
        "request_id",
        "received_at",
        F.col("position").cast("int").alias("position"),
        F.col("entry.key").alias("key"),
        F.col("entry.document_path").alias("document_path"),
    )
