"""Sentiment models. Spark distributes the examples; NumPy runs the computation in each task."""
