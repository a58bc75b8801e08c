"""Sinks: shared scratch space, versioned outputs and small record files."""
