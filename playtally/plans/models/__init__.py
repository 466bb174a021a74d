"""Models for prediction, rating, clustering and forecasting.

Features are aggregated in Spark, fitting is distributed, and only coefficients are collected to the driver.
"""
