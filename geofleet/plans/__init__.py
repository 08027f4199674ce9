"""Ready-made jobs over a folder of Parquet tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame; parameters default to the saved map view
and can be passed by keyword. Where a job's result can be stated in SQL, the
statement sits beside the job as a constant, for checking the job against
another engine.
"""
