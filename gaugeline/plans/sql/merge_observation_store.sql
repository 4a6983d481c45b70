SELECT * FROM merged_points
