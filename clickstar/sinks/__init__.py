"""Writers: the Parquet warehouse, JDBC and topics."""
