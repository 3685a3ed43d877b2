"""SQL statements of the questions computed in this package."""
