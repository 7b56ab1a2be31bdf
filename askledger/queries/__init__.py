"""Reports and jobs exposed as `(spark, data_dir)` functions over a deployment snapshot.

See `askledger.queries.snapshot` for the directory contents. Jobs that write data use scratch copies
and return their output, so the snapshot itself is never modified.
"""
