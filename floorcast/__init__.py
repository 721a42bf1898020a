"""floorcast: reserve-price (base CPM) analytics and modelling on Spark.

The package profiles ad-auction report tables, derives CPM and viewability,
trims price outliers, encodes and scales features, trains boosted trees on a
date split and publishes scored rows and run metrics as queryable tables.
Every step is a Spark DataFrame, Spark SQL or MLlib job.
"""

__version__ = "0.1.0"
