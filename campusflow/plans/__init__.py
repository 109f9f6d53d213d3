"""Jobs. Each public job takes ``(spark, folder)``, where ``folder`` holds the site's tables, and
returns a DataFrame; the transforms they are built from take and return DataFrames."""
