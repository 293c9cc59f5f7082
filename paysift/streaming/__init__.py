"""The Structured Streaming consumer and the live reports read from its state."""
