"""Readers, JSON line loaders, sinks and the incremental review loader."""
