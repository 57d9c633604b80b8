"""Writers for streams: JSON-lines folders, broker topics and batch-keyed result tables."""

__all__ = []
