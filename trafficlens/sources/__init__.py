"""Sources and sinks: tables, the feed, the topic, CSV exports, the archive
and the serving table."""
