"""Sources and sinks: declared schemas, landed API pages, landed text files, table writers."""
