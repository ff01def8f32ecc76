"""The decision feed: a batch publisher and Structured Streaming consumers."""
