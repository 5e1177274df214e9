"""Named queries as functions of (spark, tables_dir)."""
