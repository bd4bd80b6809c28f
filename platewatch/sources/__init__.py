"""I/O for the feed, the landing zone, the warehouse and relational databases."""
