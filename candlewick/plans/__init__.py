"""Whole jobs over a data folder, one function per question.

Every job takes ``(spark, data_dir, **parameters)``, reads the tables it
needs from ``data_dir`` and returns a lazy DataFrame. Jobs that must also
write (publish a table, land files) do so under the shared folder named by
``spark.checkpoint.dir`` and return what they wrote. Where a job's result
can be stated in SQL, a ``*_SQL`` constant beside it says the same thing
over tables registered under their own names; the tests compare the two.
"""
