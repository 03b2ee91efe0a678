"""Models for imputing missing prices, rents and types, and for market segmentation."""
