"""Table maintenance for correctness and read performance: reloads, upserts, purges and compaction."""
