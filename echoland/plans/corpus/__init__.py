"""Text corpus queries and their reference SQL."""
