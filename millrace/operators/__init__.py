"""DataFrame-to-DataFrame steps: validation, normalization, loading decisions, documents."""
