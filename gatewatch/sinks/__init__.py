"""Result sinks: stored result tables (Parquet or JDBC) and the HTTP metric endpoint."""
