"""SQL statements of the queries computed in this package."""
