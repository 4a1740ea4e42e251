"""Readers: CSV files, CSV text stored one line per row, and GeoJSON gazetteers."""
