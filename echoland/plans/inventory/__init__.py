"""Tile inventory queries and their reference SQL."""
