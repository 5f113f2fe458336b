"""Writers: replaced tables, partitioned facts and versioned landing tables."""
