"""Writers: text, CSV, JSON, Parquet, JDBC and catalog tables."""
