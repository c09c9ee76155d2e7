"""Market basket analysis by category and by product."""
