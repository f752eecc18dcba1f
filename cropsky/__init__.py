"""Crop-weather analytics on Spark: compute regional stress indicators from daily grids."""
