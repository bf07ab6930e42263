"""Jobs over the restaurant chain's exports, one function per report.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` with their declared schemas, and returns a lazy DataFrame.
Jobs that save tables write under the session's shared folder
(``spark.checkpoint.dir``). Where a job's result can be stated in SQL, the
SQL sits beside it as a ``*_SQL`` constant and the tests compare the two.
"""
