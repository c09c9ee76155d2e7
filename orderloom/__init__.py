"""Order-stream enrichment and sales analytics for an online marketplace, on Spark."""
