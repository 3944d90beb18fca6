"""Structured Streaming jobs over the feeds: event-time windows, sensor and log summaries,
live de-duplication and bounded-memory heavy hitters.  Every query checkpoints its
progress and state under the shared folder, so a restart neither loses nor recounts."""
