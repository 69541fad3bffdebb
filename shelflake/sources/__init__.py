"""Readers and writers: lakehouse tables, topic streams, bestseller documents, CSV and JDBC."""
