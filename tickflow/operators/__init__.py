"""Grouping, ranking, quantile and bucketing operators over DataFrames."""
