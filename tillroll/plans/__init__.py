"""Jobs that read, check and write whole layers, and the daily batch."""
