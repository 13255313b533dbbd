"""Readers and writers: HTML pages, XLSX workbooks, SDMX messages, line-numbered CSV files, Parquet publications."""
