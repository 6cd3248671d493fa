"""Batch jobs and analyses, grouped by subject.

Each module defines its DataFrame transformations, followed by the named queries: functions of
`(spark, data_dir)` that run them on the warehouse tables. Named queries that write output use
`output_dir`, defaulting to a new directory under `spark.checkpoint.dir`. If a query has a plain SQL
equivalent, it is stored next to the module as `<query>.sql`; see `gridtally.specification`.
"""
