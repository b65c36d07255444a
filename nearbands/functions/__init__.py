"""Column expressions used by the operators; all are Spark built-ins."""

from nearbands.functions.text import (
    tokens,
    shingles,
    java_string_hash,
    shingle_hash,
    shingle_hashes,
    sha256_hex,
    utf8_text,
)
from nearbands.functions.hashing import (
    INT_MAX,
    HashFamily,
    wrap32,
    affine_hash,
    load_family,
)
from nearbands.functions.bands import band_array, BAND_SEPARATOR

__all__ = [
    "tokens",
    "shingles",
    "java_string_hash",
    "shingle_hash",
    "shingle_hashes",
    "sha256_hex",
    "utf8_text",
    "INT_MAX",
    "HashFamily",
    "wrap32",
    "affine_hash",
    "load_family",
    "band_array",
    "BAND_SEPARATOR",
]
