"""Statistical models of donors and mailings, each exposed as a DataFrame function and as a `(spark, data_dir)` job."""
