"""Incrementally update tables from streams, using the same transformations as the batch jobs.

No watermarks are set, because history is backfilled and reports can arrive years late. The state therefore
holds one entry per output row. Keep it on disk with the RocksDB state store, as ``build_session`` does.
"""
