"""Table maintenance: merges, repairs and retention."""
