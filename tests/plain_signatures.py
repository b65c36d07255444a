"""Signatures and bands in plain Python, for comparison; small file logs made up for the tests."""

import datetime as dt
from collections import Counter

INT_MAX = 2147483647


def string_hash(text):
    h = 0
    units = text.encode("utf-16-be", "surrogatepass")
    for i in range(0, len(units), 2):
        h = (31 * h + (units[i] << 8 | units[i + 1])) & 0xFFFFFFFF
    return h & 2147483646


def signature(text, k, pairs):
    words = (text or "").split(" ") if text is not None else []
    hashes = {string_hash(" ".join(words[i : i + k])) for i in range(len(words) - k + 1)}
    wrap = lambda v: (v + 2**31) % 2**32 - 2**31
    return [min((wrap(a * x + b) for x in hashes), default=INT_MAX) for a, b in pairs]


def bands(values, m=3):
    return ["-".join(map(str, values[i : i + m])) for i in range(len(values) - m + 1)]


def shared(asked, stored):
    """Offsets at which a band of ``stored`` is among those of ``asked``."""
    own = set(bands(asked))
    return sum(b in own for b in bands(stored))


def family(spark, data_dir, name):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/hash_params.parquet").where(f"param_set = '{name}'").orderBy("fn_index")
    return [(r.a, r.b) for r in rows.collect()]


def at(day, hour=0):
    return dt.datetime(2026, 9, day, hour, tzinfo=dt.timezone.utc)


def index_of(files, pairs, k=2):
    """List form of the index of ``{key: text}``."""
    lists = {}
    for key, text in files.items():
        for band in bands(signature(text, k, pairs)):
            lists.setdefault(band, []).append(key)
    return Counter((band, tuple(sorted(keys)), len(keys)) for band, keys in lists.items())
