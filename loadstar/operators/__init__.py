"""DataFrame-to-DataFrame building blocks: merges, global-order aggregates,
size-checked joins and reconciliation."""
