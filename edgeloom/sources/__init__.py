"""Readers for raw text shards and stored tables.

``parse_*`` functions take a DataFrame of lines, so they work with folders, tables and streams.
``scan_*`` functions read a folder and apply the corresponding parser.
"""
