"""DataFrame -> DataFrame building blocks: filters, key merges, per-key selections, change requests and
JSON schema inference."""
