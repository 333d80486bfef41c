"""Football models: ratings, expected points, predictions and offensive styles."""
