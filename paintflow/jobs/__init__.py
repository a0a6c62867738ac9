"""Named queries: each function takes (spark, tables_dir) and returns a DataFrame.

`tables_dir` is a folder holding one Parquet dataset per source table
(`<name>.parquet`). The functions compose the operators lazily; nothing is
computed until the caller acts on the result.
"""
