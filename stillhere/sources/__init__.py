"""Activity data sources and result stores."""
