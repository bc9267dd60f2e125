"""Readers for contact tables, uploaded files and workbooks."""
