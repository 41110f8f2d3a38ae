"""Bronze layer: raw messages stored as JSON lines, partitioned by topic and hour."""
