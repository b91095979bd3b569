"""The named housing jobs. Each is a function of (spark, data_dir) that
reads the input tables from ``data_dir`` and returns a DataFrame."""
