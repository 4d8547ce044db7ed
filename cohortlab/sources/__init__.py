"""Warehouse readers, and writers for reports, exports and stored tables."""
