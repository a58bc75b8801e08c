"""Point cloud mapping queries and their reference SQL."""
