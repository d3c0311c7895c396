"""Models trained on aircraft reports.

Spark aggregates the training data into sums or weighted grid cells, and predictions are column expressions, so
neither step collects input rows to the driver.
"""
