"""Jobs that run on a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Publishing jobs are dry runs: they send to a ``RecordingQueue`` and report what it received. To publish to a real queue,
call the underlying operator with regular ``QueueOptions``, or use one of the jobs that take options and output paths:
``outbox.send_outbox``, ``limits.send_with_dead_letters`` and ``routes.send_over_all_routes``.

Most jobs have a matching ``..._SQL`` constant: a DuckDB reference query that computes the expected result
directly from the tables, without sending anything. The tests compare the two.
"""
