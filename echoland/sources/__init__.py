"""Readers for landed tables, tile files, manifests, corpora, and training run logs and metrics."""
