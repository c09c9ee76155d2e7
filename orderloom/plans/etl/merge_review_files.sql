SELECT * FROM merged_reviews
