"""Where data comes from: file listings and digests, CSV and PDF readers, the document registry
and the audit runs."""
