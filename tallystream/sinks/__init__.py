"""Text sinks: part files in hourly folders."""
