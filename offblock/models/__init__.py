"""Training, persistence, inference and explanation of Spark MLlib delay classifiers."""
