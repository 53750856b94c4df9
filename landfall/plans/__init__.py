"""One function per named job, each taking (spark, tables_dir) and returning a DataFrame."""
