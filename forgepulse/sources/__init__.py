"""Table and topic readers, feed pages, and publishing of topic messages."""
