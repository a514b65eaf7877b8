"""Jobs: operators composed over the stored tables of one folder.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that
must persist results write them under the session's shared checkpoint folder
and return what they wrote.
"""
