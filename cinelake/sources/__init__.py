"""Sources and sinks: catalog tables, the landing area and landed snapshot files."""
