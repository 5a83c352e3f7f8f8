"""Read-only reports over the landing area, the quality log, the capture feed and the fact table."""
