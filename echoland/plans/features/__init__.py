"""Classifier feature queries and their reference SQL."""
