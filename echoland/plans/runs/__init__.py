"""Training run queries and their reference SQL."""
