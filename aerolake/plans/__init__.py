"""Jobs: each reads the input tables from a folder and returns (and, where the job
calls for it, writes) its result.  Job functions take `(spark, tables_dir, ...)`."""
