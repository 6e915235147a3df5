"""Change data capture (CDC) sources: stored tables, landing directories, text dumps and Kafka."""
