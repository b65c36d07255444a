"""End-to-end jobs and the on-disk index store."""
