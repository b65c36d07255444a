"""Structured Streaming forms of signing, building and searching.

Every stream writes through ``foreachBatch`` into folders named by the batch
id, replaced on rerun, and keeps its offsets in a checkpoint folder inside
the index store.  A batch that is replayed after a failure therefore rewrites
the same outputs instead of adding to them, and a restarted stream continues
from the last committed batch.
"""
