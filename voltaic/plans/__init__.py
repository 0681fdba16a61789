"""Jobs of (spark, data_dir) that compose the operators."""
