"""Readers and writers: snapshot tables, landed delimited files, workbooks, reports, models."""
