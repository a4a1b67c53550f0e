"""Predefined queries over a directory of raw tables.

Every public function in this package's query modules takes ``(spark, data_dir)`` and returns a DataFrame.
Queries that write tables use a scratch directory scoped to the application's lifetime. To keep the tables,
call the job in ``kerbline.plans`` or ``kerbline.streaming`` with your own output paths.
"""
