"""Writers: CSV report folders under per-run folders."""

__all__ = []
