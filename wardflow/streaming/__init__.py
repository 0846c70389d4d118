"""The producer and Structured Streaming consumers for the event topic."""
