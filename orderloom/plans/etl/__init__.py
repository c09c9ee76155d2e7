"""ETL jobs for the message feed, lookup and review loads, the serving table and data checks."""
