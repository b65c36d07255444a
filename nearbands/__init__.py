"""nearbands: MinHash band indexing and near-neighbour search on Spark.

Documents are cut into word shingles, each shingle is hashed to a 30-bit
integer, and every document is summarised by a signature of n affine-hash
minima.  Overlapping windows of m signature values ("bands") form an inverted
index; two documents are neighbours when they share bands, and the number of
shared bands is their score.

Everything is expressed with DataFrame operations so that Catalyst plans the
joins, aggregations and shuffles.  The package is organised as:

* ``nearbands.functions`` - column expressions (tokens, shingle hashes,
  32-bit affine hashing, bands, UTF-8 repair, lenient JSON bodies).
* ``nearbands.sources`` - readers: tables, stored files, manifests, search
  request bodies.
* ``nearbands.operators`` - table-level operators: signing, band index,
  search, pair scoring, reports.
* ``nearbands.plans`` - end-to-end jobs over a folder of tables, including
  the versioned on-disk index store.
* ``nearbands.streaming`` - Structured Streaming forms of signing, building
  and searching.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
