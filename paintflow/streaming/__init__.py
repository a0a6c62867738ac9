"""Structured Streaming jobs.

Each job reads a landed table as a stream and applies every micro-batch with
`foreachBatch` to tables in a `TableStore`. The batch id is committed with
the tables; a micro-batch that Spark re-delivers after a failure finds its id
already committed and is skipped, so nothing is applied twice, and the
stream's checkpoint makes sure nothing is lost.
"""
