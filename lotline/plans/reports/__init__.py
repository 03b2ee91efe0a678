"""The property summary and the standard reports reviewed after every load."""
