"""Table maintenance between full loads: merges, deletes, history and compaction."""
