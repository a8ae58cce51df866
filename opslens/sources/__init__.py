"""Data sources: Parquet directories, Kafka, text files and databases."""
