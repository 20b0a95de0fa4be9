"""Feature engineering, training, evaluation and batch scoring for Spark MLlib delay models."""
