"""Models trained on the logs. Features are aggregated in Spark and fitted with Spark ML, NumPy or plain joins."""
