"""Jobs bound to a folder of Parquet tables: ``(spark, data_dir, **parameters) -> DataFrame``."""
