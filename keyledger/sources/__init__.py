"""Readers and writers.

tables        Parquet tables, text files and file streams of a data folder
text_records  delimited lines parsed into typed records, with a quarantine for rejects
json_lines    JSON documents parsed into typed members, with a quarantine for malformed ones
warehouse     tab-delimited warehouse tables, bucketed and appended tables, database selection
jdbc          database tables read in parallel range slices and appended to
sinks         JSON-lines output, previews and per-slice exports to an outside store
"""
